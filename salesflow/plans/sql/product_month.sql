, per AS (SELECT sku, sum(revenue) AS revenue FROM fact GROUP BY sku),
run AS (
    SELECT sku, sum(revenue) OVER (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING) AS upto,
           sum(revenue) OVER () AS total
    FROM per
),
sums AS (
    SELECT sku, year, month, sum(abs(quantity)) AS units, sum(revenue) AS revenue, sum(margin) AS margin,
           sum(CAST(revenue * 100 AS BIGINT)) AS cents, sum(CAST(margin * 100 AS BIGINT)) AS margin_cents
    FROM fact GROUP BY ALL
)
-- The ratio is rounded half away from zero in whole numbers.
SELECT s.sku, year, month, p.description, p.brand, p.category, p.scent_family,
       CAST(units AS BIGINT) AS units, revenue, margin,
       CASE WHEN cents <> 0
            THEN sign(margin_cents) * sign(cents)
                 * ((2 * abs(margin_cents) * 10000 + abs(cents)) // (2 * abs(cents))) / 10000 END AS margin_ratio,
       CASE WHEN upto * 100 <= total * 80 THEN 'A' WHEN upto * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM sums s JOIN run USING (sku) JOIN erp_products p ON p.sku = s.sku
