-- Rows, unknown and NULL countries.
SELECT count(*) AS total_records, count(*) FILTER (WHERE cntry = 'n/a') AS n_a_count, count(*) FILTER (WHERE cntry IS NULL) AS null_count
FROM silver_locations
