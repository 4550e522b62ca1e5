-- Category, subcategory or maintenance with leading or trailing spaces.
SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE cat != trim(cat, ' ') OR subcat != trim(subcat, ' ') OR maintenance != trim(maintenance, ' ')
