SELECT age_category, count(*) AS total_customers FROM (
  SELECT CASE WHEN age <= 9 THEN 'Child' WHEN age <= 17 THEN 'Teenager' WHEN age <= 29 THEN 'Young Adult'
              WHEN age <= 50 THEN 'Middle Age' WHEN age <= 65 THEN 'Close to Retirement' ELSE 'Retired' END AS age_category
  FROM (SELECT 2025 - year(c.birth_date) AS age
        FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
        WHERE c.birth_date IS NOT NULL))
GROUP BY age_category ORDER BY total_customers DESC, age_category
