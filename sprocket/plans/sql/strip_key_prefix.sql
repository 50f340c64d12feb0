SELECT CASE WHEN lower(substring(cid, 1, 3)) = 'nas' THEN substring(cid, 4) ELSE cid END AS cid, bdate, gen
FROM erp_cust_az12
