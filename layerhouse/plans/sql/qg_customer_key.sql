-- Repeated customer surrogate keys.
SELECT customer_key, count(*) AS duplicate_count FROM dim_customer WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1
