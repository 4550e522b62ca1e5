-- Lines, distinct orders, products and customers, amount statistics and order date range of the fact.
SELECT count(*) AS total_line_items,
       count(DISTINCT order_number) AS unique_orders,
       count(DISTINCT product_key) AS referenced_products,
       count(DISTINCT customer_key) AS referenced_customers,
       CAST(min(sales_amount) AS DECIMAL(38, 2)) AS min_sales,
       CAST(CAST(sign(sum(sales_amount)) * ((abs(sum(sales_amount)) * 200 + count(sales_amount)) // nullif(2 * count(sales_amount), 0)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS avg_sales,
       CAST(max(sales_amount) AS DECIMAL(38, 2)) AS max_sales,
       CAST(sum(sales_amount) AS DECIMAL(38, 2)) AS total_sales,
       min(order_date) AS earliest_order,
       max(order_date) AS latest_order
FROM fact_sales
