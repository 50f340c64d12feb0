SELECT prd_id, prd_key AS raw_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key
FROM crm_prd_info
