SELECT count(DISTINCT customer_key) AS total_cust_with_orders FROM fact_sales
