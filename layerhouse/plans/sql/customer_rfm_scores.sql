-- Scores from 1 to 5 for last order, orders and sales, by the share of customers with a lower value.
WITH buyers AS (
    SELECT sls_cust_id AS customer_id,
           max(sls_order_dt) AS last_order_date,
           count(DISTINCT sls_ord_num) AS orders,
           CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
    GROUP BY sls_cust_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INT) AS value_score
FROM buyers
