-- Orders, customers, lines, quantity and sales by country, product line and year, with every subtotal.
SELECT grouping(country) = 0 AS by_country,
       grouping(product_line) = 0 AS by_product_line,
       grouping(order_year) = 0 AS by_year,
       country, product_line, order_year,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS customers,
       count(*) AS line_items,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (
    SELECT f.*, c.country, p.product_line, CAST(year(f.order_date) AS INT) AS order_year
    FROM fact_sales f
    LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
) lines
GROUP BY CUBE (country, product_line, order_year)
