SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DECIMAL(38,6)) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS DECIMAL(38,6)) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(CAST(CASE WHEN count(price) > 0 THEN CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(price * 100 AS HUGEINT))) * 10000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * 0.000001 END AS DECIMAL(14,6)) AS DECIMAL(38,6)) FROM fact_sales
UNION ALL SELECT 'Total Num. Orders', CAST(count(DISTINCT order_number) AS DECIMAL(38,6)) FROM fact_sales
UNION ALL SELECT 'Total Num. Products', CAST(count(DISTINCT product_name) AS DECIMAL(38,6)) FROM dim_products
UNION ALL SELECT 'Total Num. Customers', CAST(count(*) AS DECIMAL(38,6)) FROM dim_customers
