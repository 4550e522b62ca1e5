-- Numbers that CRM and an ERP source do not share but that are one inserted, deleted or replaced character apart.
WITH crm AS (
    SELECT DISTINCT cst_key AS number
    FROM (
        SELECT cst_key,
               rank() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST) AS age
        FROM crm_cust_info
    ) dated
    WHERE age = 1 AND cst_key IS NOT NULL
), erp AS (
    SELECT DISTINCT 'demographics' AS source, cid AS number FROM silver_demographics WHERE cid IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'locations', cid FROM silver_locations WHERE cid IS NOT NULL
), pairs AS (
    SELECT e.source, c.number AS crm_number, e.number AS erp_number
    FROM erp e
    JOIN crm c ON abs(length(c.number) - length(e.number)) <= 1 AND levenshtein(c.number, e.number) = 1
    WHERE e.number NOT IN (SELECT number FROM crm)
      AND NOT EXISTS (SELECT 1 FROM erp o WHERE o.source = e.source AND o.number = c.number)
)
SELECT *, count(*) OVER (PARTITION BY source, erp_number) AS candidates FROM pairs
