-- Products per product line.
SELECT product_line, count(*) AS product_count FROM dim_products GROUP BY product_line
