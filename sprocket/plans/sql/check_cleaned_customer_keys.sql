SELECT 'erp_cust_az12' AS table_name, cid, count(*) AS cnt FROM clean_erp_cust_az12 GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
UNION ALL
SELECT 'erp_loc_a101' AS table_name, cid, count(*) AS cnt FROM clean_erp_loc_a101 GROUP BY cid HAVING count(*) > 1 OR cid IS NULL
