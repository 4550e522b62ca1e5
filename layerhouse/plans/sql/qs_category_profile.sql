-- Rows and distinct categories, subcategories and maintenance values.
SELECT count(*) AS total_records, count(DISTINCT cat) AS unique_categories,
       count(DISTINCT subcat) AS unique_subcategories, count(DISTINCT maintenance) AS unique_maintenance_values
FROM silver_categories
