SELECT p.product_name, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.product_name ORDER BY total_sales ASC NULLS FIRST, p.product_name ASC NULLS FIRST LIMIT 5
