-- Fact lines whose product key matches no product (NULL keys included).
SELECT count(*) AS orphaned_product_records FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
