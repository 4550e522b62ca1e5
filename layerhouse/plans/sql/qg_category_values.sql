-- Products per category and subcategory.
SELECT category, subcategory, count(*) AS product_count FROM dim_products GROUP BY category, subcategory
