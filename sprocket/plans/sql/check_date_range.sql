SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-07-01'
