-- Sales lines with amount and unit price repaired from the raw values.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    sls_order_dt,
    sls_ship_dt,
    sls_due_dt,
    CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
              THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details
