-- Customer keys in order of the first load (year of creation, undated last) that has the customer, then of its id.
SELECT cst_id AS customer_id,
       row_number() OVER (ORDER BY min(year(cst_create_date)) NULLS LAST, cst_id NULLS LAST) AS customer_key,
       CAST(min(year(cst_create_date)) AS INT) AS load_year
FROM crm_cust_info
GROUP BY cst_id
