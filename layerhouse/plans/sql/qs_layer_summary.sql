-- Rows and distinct primary keys of the six silver tables.
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, count(DISTINCT cst_id) AS unique_primary_keys FROM silver_customers
UNION ALL SELECT 'crm_prd_info', count(*), count(DISTINCT prd_id) FROM silver_products
UNION ALL SELECT 'crm_sales_details', count(*), count(DISTINCT sls_ord_num) FROM silver_sales
UNION ALL SELECT 'erp_cust_az12', count(*), count(DISTINCT cid) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', count(*), count(DISTINCT cid) FROM silver_locations
UNION ALL SELECT 'erp_px_cat_g1v2', count(*), count(DISTINCT id) FROM silver_categories
