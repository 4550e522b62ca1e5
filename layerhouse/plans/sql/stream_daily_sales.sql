-- Lines, distinct orders, quantity and sales per order date of the repaired sales lines.
SELECT sls_order_dt AS order_date, count(*) AS line_items, count(DISTINCT sls_ord_num) AS orders,
       sum(sls_quantity) AS total_quantity, sum(sls_sales) AS total_sales
FROM silver_sales GROUP BY sls_order_dt
