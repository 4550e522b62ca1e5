-- Product numbers held by more than one product row.
SELECT product_number, count(*) AS duplicate_count FROM dim_products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) > 1
