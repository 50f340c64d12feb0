SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender
ORDER BY total_customers DESC, gender ASC NULLS FIRST
