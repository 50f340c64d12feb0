SELECT CAST(sum(quantity) AS BIGINT) AS items_sold FROM fact_sales
