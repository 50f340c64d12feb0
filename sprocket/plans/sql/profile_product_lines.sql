SELECT DISTINCT prd_line FROM clean_crm_prd_info
