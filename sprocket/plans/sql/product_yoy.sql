SELECT order_year, product_name, current_sales, prev_year_sales,
       CAST(current_sales - prev_year_sales AS DECIMAL(21,2)) AS diff_prev_year_sales,
       CASE WHEN prev_year_sales <> 0 THEN CAST(CAST(
            sign(CAST((current_sales - prev_year_sales) * 100 AS HUGEINT)) * sign(CAST(prev_year_sales * 100 AS HUGEINT))
            * ((2 * abs(CAST((current_sales - prev_year_sales) * 100 AS HUGEINT)) * 10000 + abs(CAST(prev_year_sales * 100 AS HUGEINT)))
               // (2 * abs(CAST(prev_year_sales * 100 AS HUGEINT))))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS yoy_pct_change,
       CASE WHEN current_sales - prev_year_sales > 0 THEN 'Increase'
            WHEN current_sales - prev_year_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS prev_year_change,
       product_sales_avg,
       CAST(current_sales - product_sales_avg AS DECIMAL(38,6)) AS diff_avg_sales,
       CASE WHEN current_sales - product_sales_avg > 0 THEN 'Above Avg'
            WHEN current_sales - product_sales_avg < 0 THEN 'Below Avg' ELSE 'Hit Avg' END AS hit_avg
FROM (
  SELECT order_year, product_name, current_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS prev_year_sales,
         CAST(CAST(sign(sum(CAST(current_sales * 100 AS HUGEINT)) OVER w)
              * ((2 * abs(sum(CAST(current_sales * 100 AS HUGEINT)) OVER w) * 10000 + count(*) OVER w) // (2 * count(*) OVER w))
              AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS product_sales_avg
  FROM (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
               CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS current_sales
        FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f LEFT JOIN dim_products p ON f.product_key = p.product_key
        GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY product_name))
ORDER BY product_name ASC NULLS FIRST, order_year
