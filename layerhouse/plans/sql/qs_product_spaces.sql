-- Product names with leading or trailing spaces, with their length.
SELECT prd_nm, CAST(length(prd_nm) AS INTEGER) AS name_length FROM silver_products WHERE prd_nm != trim(prd_nm, ' ')
