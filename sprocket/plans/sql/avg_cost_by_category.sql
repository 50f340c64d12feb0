SELECT category,
       CAST(CAST(sign(sum(CAST(cost * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(cost * 100 AS HUGEINT))) + count(cost)) // (2 * count(cost)))
            AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS avg_cost
FROM dim_products GROUP BY category ORDER BY avg_cost DESC NULLS LAST, category ASC NULLS FIRST
