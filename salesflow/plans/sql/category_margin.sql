SELECT category,
       CAST(ROUND(SUM(revenue), 2) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(SUM(margin), 2) AS DECIMAL(18,2)) AS margin,
       ROUND(CAST(SUM(margin) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0), 4) AS margin_ratio,
       CAST(SUM(abs(quantity)) AS BIGINT) AS units
FROM fact GROUP BY category
