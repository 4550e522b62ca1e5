-- Rows, distinct ids and keys, missing birthdays and countries of the customer dimension.
SELECT count(*) AS total_customers, count(DISTINCT customer_id) AS unique_customer_ids,
       count(DISTINCT customer_key) AS unique_customer_keys,
       count(*) FILTER (WHERE birthday IS NULL) AS null_birthdates,
       count(*) FILTER (WHERE country IS NULL OR country = 'n/a') AS missing_country
FROM dim_customer
