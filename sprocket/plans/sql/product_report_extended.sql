SELECT product_key, product_name, category, subcategory,
       CAST(12 * (2025 - year(last_order_date)) + 7 - month(last_order_date) AS INTEGER) AS months_since_last_order,
       CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(38,6))
            ELSE CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT))
                 * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + total_orders) // (2 * total_orders))
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS avg_order_revenue,
       CASE WHEN lifespan_months = 0 THEN CAST(total_sales AS DECIMAL(38,6))
            ELSE CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * sign(lifespan_months)
                 * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) * 10000 + abs(lifespan_months)) // (2 * abs(lifespan_months)))
                 AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) END AS avg_monthly_revenue,
       CASE WHEN (CASE WHEN lifespan_months = 0 THEN total_sales * 1.0 ELSE total_sales / lifespan_months END) < 25000 THEN 'Low-Performer'
            WHEN (CASE WHEN lifespan_months = 0 THEN total_sales * 1.0 ELSE total_sales / lifespan_months END) < 60000 THEN 'Mid-Range'
            ELSE 'High-Performer' END AS product_level,
       total_orders, total_unique_customers, total_sales, total_qty_sold, last_order_date, lifespan_months
FROM (
  SELECT p.product_key, p.product_name, p.category, p.subcategory,
         count(DISTINCT f.order_number) AS total_orders,
         count(DISTINCT f.customer_key) AS total_unique_customers,
         CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_qty_sold,
         max(f.order_date) AS last_order_date,
         CAST(12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan_months
  FROM (SELECT * FROM fact_sales WHERE order_date IS NOT NULL) f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.product_key, p.product_name, p.category, p.subcategory)
