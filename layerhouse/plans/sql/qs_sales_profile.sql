-- Missing and non-positive counts, amount range and mean (half away from zero, 2 places).
SELECT
    count(*) AS total_records,
    count(*) FILTER (WHERE sls_sales IS NULL) AS null_sales,
    count(*) FILTER (WHERE sls_quantity IS NULL) AS null_quantity,
    count(*) FILTER (WHERE sls_price IS NULL) AS null_price,
    count(*) FILTER (WHERE sls_sales <= 0) AS zero_or_negative_sales,
    min(sls_sales) AS min_sales,
    max(sls_sales) AS max_sales,
    CAST(CAST(sign(sum(sls_sales)) * ((abs(sum(sls_sales)) * 200 + count(sls_sales)) // nullif(2 * count(sls_sales), 0)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS avg_sales
FROM silver_sales
