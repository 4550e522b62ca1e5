-- Where each customer number is known, and whether the genders of both sources contradict.
SELECT * FROM (
WITH crm AS (
    SELECT cst_key, upper(trim(cst_gndr, ' ')) AS gender FROM crm_cust_info
    QUALIFY rank() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST) = 1
)
SELECT customer_number,
       customer_number IN (SELECT cst_key FROM crm WHERE cst_key IS NOT NULL) AS in_crm,
       customer_number IN (SELECT cid FROM silver_demographics WHERE cid IS NOT NULL) AS in_demographics,
       customer_number IN (SELECT cid FROM silver_locations WHERE cid IS NOT NULL) AS in_locations,
       EXISTS (
           SELECT 1 FROM crm c JOIN silver_demographics d ON c.cst_key = d.cid
           WHERE c.cst_key = customer_number AND ((c.gender = 'F' AND d.gen = 'Male') OR (c.gender = 'M' AND d.gen = 'Female'))
       ) AS gender_conflict
FROM (
    SELECT cst_key AS customer_number FROM crm UNION SELECT cid FROM silver_demographics UNION SELECT cid FROM silver_locations
) numbers
WHERE customer_number IS NOT NULL
) found
