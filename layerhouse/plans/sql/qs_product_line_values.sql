-- Rows per product line.
SELECT prd_line, count(*) AS value_count FROM silver_products GROUP BY prd_line
