SELECT CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales FROM fact_sales
