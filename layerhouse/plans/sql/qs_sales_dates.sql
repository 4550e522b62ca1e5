-- Lines ordered after shipping or after the due date.
SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
