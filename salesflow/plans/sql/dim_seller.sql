SELECT CAST(seller_id AS BIGINT) AS seller_id, seller_name, region,
       CAST(monthly_target AS DECIMAL(18,2)) AS monthly_target,
       (CASE WHEN regexp_matches(terminated_on, '^\d{4}-\d{2}-\d{2}$')
             THEN try_strptime(terminated_on, '%Y-%m-%d')::DATE END) IS NULL AS is_active
FROM crm_sellers
