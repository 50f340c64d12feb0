SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gender, cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
        cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
        cst_gender ASC NULLS FIRST) AS rn FROM crm_cust_info)
WHERE rn = 1
