-- Amount more than one cent away from quantity times price.
SELECT order_number, quantity, price,
       CAST(CAST(quantity AS BIGINT) * price AS DECIMAL(15, 2)) AS calculated_amount,
       sales_amount,
       CAST(CAST(sales_amount AS BIGINT) - CAST(quantity AS BIGINT) * price AS DECIMAL(38, 2)) AS variance
FROM fact_sales
WHERE abs(CAST(sales_amount AS BIGINT) - CAST(quantity AS BIGINT) * price) > 0.01
