-- Rows per marital status.
SELECT cst_marital_status, count(*) AS value_count FROM silver_customers GROUP BY cst_marital_status
