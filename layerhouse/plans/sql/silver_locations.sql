-- ERP locations: dashes removed from ids, country codes mapped case-sensitively, blanks to n/a.
SELECT
    replace(cid, '-', '') AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
         WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
         WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
         ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
