, days AS (
    SELECT CAST(range AS DATE) AS day
    FROM range((SELECT date_trunc('month', min(order_date)) FROM fact), (SELECT last_day(max(order_date)) + 1 FROM fact), INTERVAL 1 DAY)
),
held AS (
    SELECT DISTINCT a.seller_id, a.customer_id, d.day
    FROM crm_assignments a JOIN crm_sellers s ON s.seller_id = a.seller_id JOIN customers c ON c.customer_id = a.customer_id
    JOIN days d ON d.day >= CAST(a.started_on AS DATE) AND d.day <= COALESCE(CAST(a.ended_on AS DATE), d.day)
               AND d.day <= COALESCE(CAST(s.terminated_on AS DATE), d.day)
),
sales AS (SELECT customer_id, order_date, sum(revenue) AS revenue FROM fact GROUP BY ALL)
SELECT h.seller_id, CAST(year(h.day) AS INTEGER) AS year, CAST(month(h.day) AS INTEGER) AS month,
       count(DISTINCT h.customer_id) AS customers, count(DISTINCT s.customer_id) AS buyers,
       COALESCE(sum(s.revenue), 0) AS revenue, count(DISTINCT s.customer_id) / count(DISTINCT h.customer_id) AS coverage
FROM held h LEFT JOIN sales s ON s.customer_id = h.customer_id AND s.order_date = h.day
GROUP BY ALL
