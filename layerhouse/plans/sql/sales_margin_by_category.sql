-- Sales, cost and margin per category, costed with the version valid on the order date.
SELECT category_id,
       count(*) FILTER (WHERE costed) AS costed_lines,
       count(*) FILTER (WHERE NOT costed) AS uncosted_lines,
       CAST(coalesce(sum(sls_sales) FILTER (WHERE costed), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(sls_quantity * prd_cost) FILTER (WHERE costed), 0) AS BIGINT) AS total_cost,
       CAST(coalesce(sum(sls_sales - sls_quantity * prd_cost) FILTER (WHERE costed), 0) AS BIGINT) AS margin
FROM (
    SELECT s.sls_sales, s.sls_quantity, p.prd_cost, p.cat_id AS category_id,
           p.prd_id IS NOT NULL AND s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL AS costed
    FROM (SELECT *, row_number() OVER () AS line FROM silver_sales) s
    LEFT JOIN silver_products p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
    QUALIFY row_number() OVER (PARTITION BY s.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC) = 1
) versioned
GROUP BY category_id
