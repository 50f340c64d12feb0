SELECT cst_id, cst_key,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'Unknown' END AS cst_marital_status,
       CASE upper(trim(cst_gender, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS cst_gender
FROM crm_cust_info
