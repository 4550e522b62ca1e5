-- Rows per gold relation and fact lines orphaned on either side, each counted once.
SELECT 'dim_customer' AS object_name, 'DIMENSION' AS object_type, count(*) AS record_count, CAST(0 AS BIGINT) AS orphaned_records FROM dim_customer
UNION ALL SELECT 'dim_products', 'DIMENSION', count(*), 0 FROM dim_products
UNION ALL SELECT 'fact_sales', 'FACT', count(*),
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
                        OR NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_key = f.customer_key))
FROM fact_sales f
