SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM fact GROUP BY 1
