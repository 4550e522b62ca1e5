-- Amount not equal to quantity times price, or a value missing or not positive.
SELECT
    sls_ord_num,
    sls_quantity,
    sls_price,
    CAST(CAST(sls_quantity AS BIGINT) * sls_price AS DECIMAL(15, 2)) AS calculated_sales,
    sls_sales,
    CAST(CAST(sls_sales AS BIGINT) - CAST(sls_quantity AS BIGINT) * sls_price AS DECIMAL(38, 2)) AS difference
FROM silver_sales
WHERE sls_sales != CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
