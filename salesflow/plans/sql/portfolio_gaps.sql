, all_orders AS (
    SELECT CAST(customer_id AS BIGINT) AS customer_id, status = 'cancelled' AS is_cancelled,
           CASE WHEN status = 'cancelled' THEN CAST(0 AS DECIMAL(18,2)) ELSE CAST(total AS DECIMAL(18,2)) END AS net_value,
           COALESCE(CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$')
                         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END,
                    CASE WHEN regexp_matches(order_date, '^\d{2}/\d{2}/\d{4}$')
                         THEN try_strptime(order_date, '%d/%m/%Y')::DATE END) AS order_date
    FROM erp_orders
),
per AS (
    SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           count(*) AS order_count, SUM(net_value) AS net_revenue
    FROM all_orders WHERE NOT is_cancelled GROUP BY customer_id
),
rows_held AS (
    SELECT a.customer_id, a.ended_on IS NULL AS is_open, s.seller_id IS NOT NULL AS known,
           s.terminated_on IS NOT NULL AS gone
    FROM crm_assignments a LEFT JOIN crm_sellers s ON s.seller_id = a.seller_id
)
SELECT c.customer_id, c.customer_name,
       CASE WHEN EXISTS (FROM rows_held r WHERE r.customer_id = c.customer_id AND is_open AND known AND gone) THEN 'orphaned'
            WHEN EXISTS (FROM rows_held r WHERE r.customer_id = c.customer_id AND is_open AND NOT known) THEN 'unknown_seller'
            WHEN EXISTS (FROM rows_held r WHERE r.customer_id = c.customer_id) THEN 'ended'
            ELSE 'never_assigned' END AS cause,
       per.last_order_date,
       CAST(date_diff('day', per.last_order_date, (SELECT max(order_date) FROM all_orders)) AS INTEGER) AS days_idle,
       CAST(COALESCE(per.net_revenue, 0) AS DECIMAL(18,2)) AS net_revenue
FROM customers c LEFT JOIN per ON per.customer_id = c.customer_id
WHERE NOT EXISTS (FROM rows_held r WHERE r.customer_id = c.customer_id AND is_open AND known AND NOT gone)
