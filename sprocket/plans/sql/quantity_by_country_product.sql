SELECT c.country, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country, p.product_name
ORDER BY c.country ASC NULLS FIRST, quantity_sold DESC NULLS LAST, p.product_name ASC NULLS FIRST
