-- Product versions: key split into category id and number, cost defaulted, line decoded, end = next start - 1 day per raw key.
SELECT
    prd_id,
    replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
    substring(raw_key, 7) AS prd_key,
    prd_nm,
    CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    prd_start_dt,
    CAST(lead(prd_start_dt) OVER (PARTITION BY raw_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM (SELECT *, prd_key AS raw_key FROM crm_prd_info) p
