SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(count(*) FILTER (WHERE stage NOT IN ('won', 'lost')) AS BIGINT) AS open_opportunities,
       CAST(count(*) FILTER (WHERE stage = 'won') AS BIGINT) AS won_opportunities,
       count(*) FILTER (WHERE stage = 'won') / count(*) AS win_rate
FROM (SELECT customer_id, stage,
             CASE WHEN regexp_matches(opened_on, '^\d{4}-\d{2}-\d{2}$')
                  THEN try_strptime(opened_on, '%Y-%m-%d')::DATE END AS d
      FROM crm_opportunities)
WHERE d < DATE '2026-08-01'
GROUP BY customer_id
