SELECT CAST(CASE WHEN count(price) > 0 THEN CAST(sign(sum(CAST(price * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(price * 100 AS HUGEINT))) * 10000 + count(price)) // (2 * count(price))) AS DECIMAL(38,0)) * 0.000001 END AS DECIMAL(14,6)) AS avg_price FROM fact_sales
