-- Different customers with an order in the 90 days up to each day.
WITH dated AS (
    SELECT DISTINCT sls_cust_id, sls_order_dt
    FROM crm_sales_details
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
)
SELECT CAST(d.day AS DATE) AS day, count(DISTINCT o.sls_cust_id) AS active_customers
FROM (SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY)) AS day FROM dated) d
LEFT JOIN dated o ON o.sls_order_dt BETWEEN d.day - INTERVAL 89 DAY AND d.day
GROUP BY d.day
