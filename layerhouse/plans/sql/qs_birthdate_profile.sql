-- Known birth dates: count, range and mean age in calendar years (half away from zero, 1 place).
SELECT
    count(*) AS total_records,
    count(*) FILTER (WHERE bdate IS NULL) AS null_birthdates,
    min(bdate) AS oldest_birthdate,
    max(bdate) AS most_recent_birthdate,
    CAST(CAST(sign(sum(2026 - year(bdate))) * ((abs(sum(2026 - year(bdate))) * 20 + count(*)) // nullif(2 * count(*), 0)) AS DECIMAL(38, 0)) / 10 AS DECIMAL(38, 1)) AS avg_age
FROM silver_demographics
WHERE bdate IS NOT NULL
