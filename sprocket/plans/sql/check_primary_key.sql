SELECT cid, count(*) AS cnt FROM erp_cust_az12 GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
