-- Rows per maintenance value.
SELECT maintenance, count(*) AS category_count FROM silver_categories GROUP BY maintenance
