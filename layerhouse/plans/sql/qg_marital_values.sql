-- Customers per marital status.
SELECT marital_status, count(*) AS customer_count FROM dim_customer GROUP BY marital_status
