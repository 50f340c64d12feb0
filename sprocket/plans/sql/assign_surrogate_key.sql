SELECT CAST(row_number() OVER (ORDER BY cst_id ASC NULLS FIRST) AS BIGINT) AS customer_key, cst_id FROM clean_crm_cust_info
