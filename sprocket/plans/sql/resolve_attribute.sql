SELECT c.cst_id, c.cst_gender AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gender <> 'Unknown' THEN c.cst_gender ELSE coalesce(d.gen, 'Unknown') END AS gender
FROM clean_crm_cust_info c LEFT JOIN clean_erp_cust_az12 d ON c.cst_key = d.cid
