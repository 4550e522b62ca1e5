-- NULL or repeated customer ids in silver customers.
SELECT cst_id, count(*) AS duplicate_count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
