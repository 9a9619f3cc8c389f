, bought AS (SELECT DISTINCT customer_id, sku FROM fact WHERE NOT is_return),
buyers AS (SELECT sku, count(*) AS n FROM bought GROUP BY sku),
likeness AS (
    SELECT a.sku, b.sku AS other, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.sku <> b.sku
    JOIN buyers x ON x.sku = a.sku JOIN buyers y ON y.sku = b.sku
    GROUP BY a.sku, b.sku
),
scores AS (
    SELECT b.customer_id, l.other AS sku, round(sum(l.likeness), 6) AS score
    FROM bought b JOIN likeness l ON l.sku = b.sku
    WHERE NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.sku = l.other)
    GROUP BY b.customer_id, l.other
),
ranked AS (
    SELECT s.customer_id, s.sku, p.description, s.score,
           row_number() OVER (PARTITION BY s.customer_id ORDER BY s.score DESC, s.sku) AS rank
    FROM scores s JOIN erp_products p ON p.sku = s.sku
    WHERE p.is_active = 'S' AND s.score > 0
)
SELECT r.customer_id, r.rank, r.sku, r.description, r.score, t.balance
FROM ranked r
LEFT JOIN (SELECT sku, CAST(arg_max(balance, CAST(snapshot_date AS DATE)) AS INTEGER) AS balance FROM erp_stock GROUP BY sku) t
       ON t.sku = r.sku
WHERE r.rank <= 5
