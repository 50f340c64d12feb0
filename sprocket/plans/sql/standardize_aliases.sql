SELECT cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'Unknown'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS cntry
FROM erp_loc_a101
