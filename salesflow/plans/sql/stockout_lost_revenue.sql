, sold AS (SELECT sku, order_date, revenue FROM fact WHERE NOT is_return),
weeks AS (
    SELECT DISTINCT s.sku, CAST(s.snapshot_date AS DATE) AS day, CAST(s.balance AS INTEGER) = 0 AS is_out, p.brand
    FROM erp_stock s JOIN erp_products p ON p.sku = s.sku
    WHERE CAST(s.snapshot_date AS DATE) + 6 <= (SELECT max(order_date) FROM sold)
),
earned AS (
    SELECT w.sku, w.brand, w.is_out, w.day, COALESCE(sum(s.revenue), 0) AS revenue
    FROM weeks w LEFT JOIN sold s ON s.sku = w.sku AND s.order_date BETWEEN w.day AND w.day + 6
    GROUP BY ALL
),
per AS (
    SELECT sku, brand, count(*) FILTER (is_out) AS weeks_out, count(*) FILTER (NOT is_out) AS weeks_in,
           CAST(COALESCE(sum(revenue) FILTER (is_out), 0) AS DECIMAL(18,2)) AS revenue_out,
           CAST(COALESCE(sum(revenue) FILTER (NOT is_out), 0) AS DECIMAL(18,2)) AS revenue_in
    FROM earned GROUP BY ALL
)
SELECT *, CASE WHEN weeks_in > 0
               THEN (2 * weeks_out * CAST(revenue_in * 100 AS HUGEINT) + weeks_in) // (2 * weeks_in) / 100 END AS expected_revenue,
       expected_revenue - revenue_out AS lost_revenue
FROM per WHERE weeks_out > 0
