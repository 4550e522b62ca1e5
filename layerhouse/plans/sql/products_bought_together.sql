-- The five products that share most orders with each product.
SELECT * FROM (
WITH baskets AS (
    SELECT DISTINCT sls_ord_num AS order_number, sls_prd_key AS product FROM crm_sales_details
    WHERE sls_prd_key IN (SELECT prd_key FROM silver_products WHERE prd_key IS NOT NULL)
)
SELECT product_number, companion_number, CAST(companion_rank AS INTEGER) AS companion_rank, orders_together, product_orders, orders_together / product_orders AS share
FROM (
    SELECT a.product AS product_number, b.product AS companion_number, count(*) AS orders_together,
           row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product) AS companion_rank,
           (SELECT count(*) FROM baskets o WHERE o.product = a.product) AS product_orders
    FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product <> b.product
    GROUP BY a.product, b.product
) ranked
WHERE companion_rank <= 5
) found
