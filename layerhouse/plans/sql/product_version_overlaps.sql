-- Common days of versions of one product number under different product keys.
WITH versions AS (
    SELECT substring(prd_key, 7) AS product_number, prd_key, prd_start_dt AS since,
           lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS LAST) - 1 AS until
    FROM crm_prd_info
), valid AS (
    SELECT *, coalesce(until, DATE '9999-12-31') AS last_day
    FROM versions
    WHERE since IS NOT NULL AND (until IS NULL OR until >= since)
)
SELECT a.product_number, a.prd_key AS first_key, b.prd_key AS second_key,
       greatest(a.since, b.since) AS valid_from,
       nullif(least(a.last_day, b.last_day), DATE '9999-12-31') AS valid_to
FROM valid a
JOIN valid b ON a.product_number = b.product_number AND a.prd_key < b.prd_key
            AND a.since <= b.last_day AND b.since <= a.last_day
