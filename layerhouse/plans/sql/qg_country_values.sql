-- Customers per country.
SELECT country, count(*) AS customer_count FROM dim_customer GROUP BY country
