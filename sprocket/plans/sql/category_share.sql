SELECT category, total_sales,
       CASE WHEN grand <> 0 THEN CAST(CAST(CAST(
            sign(CAST(total_sales * 100 AS HUGEINT)) * sign(CAST(grand * 100 AS HUGEINT))
            * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + abs(CAST(grand * 100 AS HUGEINT)))
               // (2 * abs(CAST(grand * 100 AS HUGEINT))))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS part_of_whole
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
             sum(sum(f.sales_amount)) OVER () AS grand
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY p.category)
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
