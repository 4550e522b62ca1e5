-- Monthly sales with running total and change from the previous month.
SELECT order_month, total_sales,
       sum(total_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       total_sales - lag(total_sales) OVER (ORDER BY order_month) AS change_from_prior
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, coalesce(sum(sales_amount), 0) AS total_sales
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
) m
