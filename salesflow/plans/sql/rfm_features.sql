SELECT customer_id, DATE '2026-08-01' - max(order_date) AS recency_days, count(DISTINCT order_id) AS order_count,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue, sum(revenue) / count(DISTINCT order_id) AS avg_ticket,
       CAST(sum(margin) AS DOUBLE) AS total_margin,
       CASE WHEN sum(revenue) <> 0 THEN sum(margin) / sum(revenue) END AS margin_ratio
FROM fact WHERE order_date < DATE '2026-08-01' GROUP BY customer_id
