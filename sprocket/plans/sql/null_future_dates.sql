SELECT cid, CASE WHEN bdate > DATE '2025-07-01' THEN NULL ELSE bdate END AS bdate, gen FROM erp_cust_az12
