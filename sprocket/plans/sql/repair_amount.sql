SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * abs(sls_price)
            WHEN sls_quantity * abs(sls_price) IS NOT NULL AND sls_quantity * abs(sls_price) <> sls_sales
                 THEN sls_quantity * abs(sls_price)
            ELSE sls_sales END AS DECIMAL(10,2)) AS sls_sales,
       sls_quantity, sls_price
FROM crm_sales_details
