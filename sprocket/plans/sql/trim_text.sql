SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       cst_marital_status, cst_gender, cst_create_date
FROM crm_cust_info
