-- Rows per country.
SELECT cntry, count(*) AS location_count FROM silver_locations GROUP BY cntry
