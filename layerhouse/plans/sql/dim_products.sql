-- Product dimension: current versions left-joined to categories, numbered by start date then product number (NULL last).
SELECT
    row_number() OVER (ORDER BY p.prd_start_dt ASC NULLS LAST, p.prd_key ASC NULLS LAST, p.prd_id, k.subcat) AS product_key,
    p.prd_id AS product_id,
    p.prd_key AS product_number,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    k.cat AS category,
    k.subcat AS subcategory,
    k.maintenance,
    p.prd_cost AS product_cost,
    p.prd_line AS product_line,
    p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories k ON p.cat_id = k.id
WHERE p.prd_end_dt IS NULL
