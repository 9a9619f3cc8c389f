SELECT year,
       CAST(SUM(CASE WHEN NOT is_return THEN revenue ELSE 0 END) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(SUM(CASE WHEN is_return THEN revenue ELSE 0 END) AS DECIMAL(18,2)) AS returns,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS net_revenue
FROM fact GROUP BY year
