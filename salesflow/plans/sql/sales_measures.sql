SELECT segment, sum(revenue) AS revenue, sum(margin) AS margin, count(DISTINCT order_id) AS orders,
       sum(revenue) / count(DISTINCT order_id) AS avg_ticket,
       CASE WHEN sum(revenue) <> 0 THEN sum(margin) / sum(revenue) END AS margin_ratio
FROM fact WHERE year IN (2025, 2026) GROUP BY segment
