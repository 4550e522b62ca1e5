-- Missing or non-positive amount, or non-positive quantity or price.
SELECT order_number, quantity, price, sales_amount FROM fact_sales
WHERE sales_amount IS NULL OR sales_amount <= 0 OR quantity <= 0 OR price <= 0
