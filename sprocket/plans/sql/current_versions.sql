SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt FROM clean_crm_prd_info WHERE prd_end_dt IS NULL
