SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details
