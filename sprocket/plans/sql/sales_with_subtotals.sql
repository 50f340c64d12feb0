WITH lines AS (
  SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS order_year, f.*
  FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
)
SELECT country, category, order_year,
       grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories, grouping(order_year) = 1 AS all_years,
       CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_qty,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM lines GROUP BY CUBE (country, category, order_year)
