SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
       CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales,
       count(DISTINCT customer_key) AS total_customer, count(DISTINCT product_key) AS total_products,
       CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(CASE WHEN count(price) > 0 THEN CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(price * 100 AS HUGEINT))) * 10000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * 0.000001 END AS DECIMAL(14,6)) AS avg_price
FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) GROUP BY 1 ORDER BY 1
