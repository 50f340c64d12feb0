SELECT prd_id, prd_key, CAST(coalesce(prd_cost, 0) AS DECIMAL(10,2)) AS prd_cost FROM crm_prd_info
