SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101
