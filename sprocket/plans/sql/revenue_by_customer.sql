SELECT c.customer_key, c.first_name, c.last_name, c.first_name || ' ' || c.last_name AS full_name,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS LAST, c.customer_key ASC NULLS FIRST
