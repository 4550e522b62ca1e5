-- Customer numbers with leading or trailing spaces, with their length.
SELECT cst_key, CAST(length(cst_key) AS INTEGER) AS key_length FROM silver_customers WHERE cst_key != trim(cst_key, ' ')
