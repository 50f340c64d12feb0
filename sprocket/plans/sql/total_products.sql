SELECT count(product_name) AS total_products FROM dim_products
