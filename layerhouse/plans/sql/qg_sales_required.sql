-- Lines missing order number, a key, order date, amount or quantity.
SELECT count(*) AS missing_field_count FROM fact_sales
WHERE order_number IS NULL OR product_key IS NULL OR customer_key IS NULL OR order_date IS NULL
   OR sales_amount IS NULL OR quantity IS NULL
