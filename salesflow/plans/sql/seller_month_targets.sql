, sellers AS (
    SELECT seller_id, seller_name, region, CAST(hired_on AS DATE) AS hired_on, CAST(terminated_on AS DATE) AS terminated_on,
           CAST(monthly_target AS DECIMAL(18,2)) AS monthly_target
    FROM (SELECT * FROM crm_sellers UNION ALL BY NAME SELECT * FROM crm_new_sellers)
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS DATE) AS first_day FROM fact
),
sold AS (SELECT seller_id, year, month, sum(revenue) AS revenue FROM fact GROUP BY ALL)
SELECT s.seller_id, seller_name, region, CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month,
       coalesce(revenue, 0) AS revenue, monthly_target,
       -- Rounded half away from zero in whole numbers.
       CASE WHEN monthly_target <> 0 THEN sign(coalesce(revenue, 0))
            * ((2 * CAST(abs(coalesce(revenue, 0)) * 100 AS BIGINT) * 10000 + CAST(monthly_target * 100 AS BIGINT))
               // (2 * CAST(monthly_target * 100 AS BIGINT))) / 10000 END AS attainment,
       revenue IS NULL AS no_sales
FROM sellers s CROSS JOIN months
LEFT JOIN sold ON sold.seller_id = s.seller_id AND sold.year = year(first_day) AND sold.month = month(first_day)
WHERE revenue IS NOT NULL
   OR (coalesce(hired_on <= last_day(first_day), true) AND coalesce(terminated_on >= first_day, true))
