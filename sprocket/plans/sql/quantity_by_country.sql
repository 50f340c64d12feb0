SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS quantity_sold
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY quantity_sold DESC NULLS LAST, c.country ASC NULLS FIRST
