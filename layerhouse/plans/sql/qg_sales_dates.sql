-- Order, shipping and due dates out of sequence.
SELECT order_number, order_date, shipping_date, due_date FROM fact_sales
WHERE order_date > shipping_date OR order_date > due_date OR shipping_date > due_date
