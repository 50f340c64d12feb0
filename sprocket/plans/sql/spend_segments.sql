SELECT cust_level, count(customer_key) AS total_customers FROM (
  SELECT customer_key,
         CASE WHEN history >= 12 AND spent > 5000 THEN 'VIP'
              WHEN history >= 12 AND spent >= 0 AND spent <= 5000 THEN 'Regular' ELSE 'New' END AS cust_level
  FROM (SELECT customer_key,
               12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS history,
               sum(sales_amount) AS spent
        FROM fact_sales GROUP BY customer_key))
GROUP BY cust_level ORDER BY total_customers DESC, cust_level
