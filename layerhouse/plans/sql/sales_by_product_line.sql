-- Orders, quantity and sales per product line and category.
SELECT
    p.product_line,
    p.category,
    count(DISTINCT f.order_number) AS total_orders,
    sum(f.quantity) AS total_quantity_sold,
    CAST(sum(f.sales_amount) AS DECIMAL(38, 2)) AS total_sales
FROM fact_sales f
JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_line, p.category
