-- Birth dates before 1924 or after 2026-01-01, with birth year and age in calendar years.
SELECT cid, bdate, CAST(year(bdate) AS INTEGER) AS birth_year, CAST(2026 - year(bdate) AS INTEGER) AS approximate_age
FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
