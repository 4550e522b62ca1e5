-- Orders, lines, quantity, sales and customers per calendar month of the order date.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(DISTINCT order_number) AS total_orders,
       count(*) AS line_items,
       sum(quantity) AS total_quantity,
       sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS customers
FROM fact_sales
GROUP BY 1
