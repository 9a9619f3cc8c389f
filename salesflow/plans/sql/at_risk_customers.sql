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
idle AS (
    SELECT c.customer_id, c.customer_name, c.segment, c.city, per.last_order_date, per.order_count,
           CAST(date_diff('day', per.last_order_date, (SELECT max(order_date) FROM all_orders)) AS INTEGER) AS days_idle,
           CAST(per.net_revenue * 100 AS HUGEINT) AS cents,
           12 * (year(last_order_date) - year(first_order_date)) + month(last_order_date) - month(first_order_date) AS whole,
           day(last_order_date) - day(first_order_date) AS odd_days,
           last_day(last_order_date) = last_order_date AND last_day(first_order_date) = first_order_date AS month_ends
    FROM customers c JOIN per ON per.customer_id = c.customer_id
),
-- Months of buying in units of 0.00000001.
spans AS (
    SELECT *, CASE WHEN month_ends THEN CAST(whole AS HUGEINT) * 100000000
                   ELSE (2 * CAST(31 * whole + odd_days AS HUGEINT) * 100000000 + 31) // 62 END AS months
    FROM idle WHERE days_idle > 90
)
SELECT customer_id, customer_name, segment, city, last_order_date, days_idle, order_count,
       CASE WHEN months <> 0
            THEN sign(cents) * ((2 * abs(cents) * 100000000 + months) // (2 * months)) / 100 END AS monthly_revenue
FROM spans
