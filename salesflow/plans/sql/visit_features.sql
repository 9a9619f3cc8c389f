SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(count(*) FILTER (WHERE d >= DATE '2026-08-01' - INTERVAL 90 DAY) AS BIGINT) AS visits_90d,
       count(*) FILTER (WHERE result = 'order_placed') / count(*) AS visit_conversion
FROM (SELECT customer_id, result,
             CASE WHEN regexp_matches(visited_on, '^\d{4}-\d{2}-\d{2}$')
                  THEN try_strptime(visited_on, '%Y-%m-%d')::DATE END AS d
      FROM crm_visits)
WHERE d < DATE '2026-08-01'
GROUP BY customer_id
