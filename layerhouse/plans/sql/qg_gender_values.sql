-- Customers per gender.
SELECT gender, count(*) AS customer_count FROM dim_customer GROUP BY gender
