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
)
SELECT c.customer_id, c.tax_id, c.customer_name, c.segment, c.city, c.state, c.registered_on,
       per.first_order_date, per.last_order_date,
       CAST(COALESCE(per.order_count, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(per.net_revenue, 0) AS DECIMAL(18,2)) AS net_revenue,
       CAST(date_diff('day', per.last_order_date, (SELECT max(order_date) FROM all_orders)) AS INTEGER) AS days_idle
FROM customers c LEFT JOIN per ON per.customer_id = c.customer_id
