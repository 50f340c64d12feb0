SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category ASC NULLS FIRST, subcategory ASC NULLS FIRST, product_name ASC NULLS FIRST
