SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price = 0 THEN
              CASE WHEN sls_quantity <> 0 THEN
                CAST(sign(CAST(sls_sales * 100 AS BIGINT)) * sign(sls_quantity)
                     * ((2 * abs(CAST(sls_sales * 100 AS BIGINT)) + abs(sls_quantity)) // (2 * abs(sls_quantity)))
                     AS DECIMAL(18,0)) * 0.01
              END
            WHEN sls_price < 0 THEN -sls_price
            ELSE sls_price END AS DECIMAL(10,2)) AS sls_price
FROM crm_sales_details
