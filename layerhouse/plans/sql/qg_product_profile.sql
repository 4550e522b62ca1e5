-- Rows, distinct ids and keys, cost range and mean, missing categories of the product dimension.
SELECT count(*) AS total_products, count(DISTINCT product_id) AS unique_product_ids,
       count(DISTINCT product_key) AS unique_product_keys,
       CAST(min(product_cost) AS DECIMAL(38, 2)) AS min_cost,
       CAST(CAST(sign(sum(product_cost)) * ((abs(sum(product_cost)) * 200 + count(product_cost)) // nullif(2 * count(product_cost), 0)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS avg_cost,
       CAST(max(product_cost) AS DECIMAL(38, 2)) AS max_cost,
       count(*) FILTER (WHERE category IS NULL OR category = 'n/a') AS missing_category
FROM dim_products
