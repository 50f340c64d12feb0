SELECT product_name, total_sales, rnk_products FROM (
  SELECT p.product_name, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
         CAST(row_number() OVER (ORDER BY sum(f.sales_amount) DESC NULLS LAST, p.product_name ASC NULLS FIRST) AS INTEGER) AS rnk_products
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_name)
WHERE rnk_products <= 5 ORDER BY rnk_products
