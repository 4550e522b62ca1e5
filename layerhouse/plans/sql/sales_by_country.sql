-- Orders, lines, sales and mean price (half away from zero, 2 places) per customer country.
SELECT
    c.country,
    count(DISTINCT f.order_number) AS total_orders,
    count(f.order_number) AS total_line_items,
    CAST(sum(f.sales_amount) AS DECIMAL(38, 2)) AS total_sales,
    CAST(CAST(sign(sum(f.price)) * ((abs(sum(f.price)) * 200 + count(f.price)) // nullif(2 * count(f.price), 0)) AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS avg_price
FROM fact_sales f
JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.country
