SELECT category, count(*) AS total_products FROM dim_products GROUP BY category
ORDER BY total_products DESC, category ASC NULLS FIRST
