-- Customers by month of first order and months since.
SELECT cohort_month, months_since, customers, max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       customers / max(CASE WHEN months_since = 0 THEN customers END) OVER (PARTITION BY cohort_month) AS retention
FROM (
    SELECT first_month AS cohort_month, CAST(date_diff('month', first_month, order_month) AS INTEGER) AS months_since, count(DISTINCT id) AS customers
    FROM (
        SELECT sls_cust_id AS id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
               CAST(date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id)) AS DATE) AS first_month
        FROM crm_sales_details
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)
    ) dated
    GROUP BY 1, 2
) counted
