-- Rows per gender.
SELECT gen, count(*) AS value_count FROM silver_demographics GROUP BY gen
