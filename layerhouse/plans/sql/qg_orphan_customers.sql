-- Fact lines whose customer key matches no customer (NULL keys included).
SELECT count(*) AS orphaned_customer_records FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key)
