SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS DECIMAL(30,2)) AS running_total_sales,
       avg(CAST(avg_price AS DOUBLE)) OVER (ORDER BY order_date) AS moving_avg
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales,
             CAST(CASE WHEN count(price) > 0 THEN CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(price * 100 AS HUGEINT))) * 10000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * 0.000001 END AS DECIMAL(14,6)) AS avg_price
      FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) GROUP BY 1)
ORDER BY order_date
