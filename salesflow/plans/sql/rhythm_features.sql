, past AS (SELECT DISTINCT customer_id, order_id, order_date FROM fact WHERE order_date < DATE '2026-08-01'),
days AS (SELECT DISTINCT customer_id, order_date FROM past),
gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days
),
spread AS (
    SELECT customer_id, CASE WHEN count(gap) >= 2 THEN stddev_samp(gap) END AS gap_stddev_days FROM gaps GROUP BY customer_id
),
per AS (
    SELECT customer_id, DATE '2026-08-01' - max(order_date) AS recency,
           CASE WHEN count(*) > 1 THEN (max(order_date) - min(order_date)) / (count(*) - 1) END AS mean_gap_days,
           count(*) FILTER (WHERE order_date >= DATE '2026-08-01' - 90) AS orders_90d
    FROM past GROUP BY customer_id
)
SELECT customer_id, mean_gap_days, gap_stddev_days,
       CASE WHEN mean_gap_days > 0 THEN least(recency / mean_gap_days, 10) END AS relative_delay, orders_90d
FROM per JOIN spread USING (customer_id)
