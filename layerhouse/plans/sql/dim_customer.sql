-- Customer dimension: silver customers left-joined to demographics and locations, numbered by customer id (NULL last).
SELECT
    row_number() OVER (ORDER BY c.cst_id ASC NULLS LAST, c.cst_key, d.cid, d.bdate, d.gen, l.cntry) AS customer_key,
    c.cst_id AS customer_id,
    c.cst_key AS customer_number,
    c.cst_firstname AS first_name,
    c.cst_lastname AS last_name,
    l.cntry AS country,
    c.cst_marital_status AS marital_status,
    coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
    d.bdate AS birthday,
    c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid
