, years AS (SELECT *, order_date >= DATE '2025-09-01' AS is_later FROM fact WHERE order_date BETWEEN DATE '2024-09-01' AND DATE '2026-08-31'),
skus AS (
    SELECT brand, sku, COALESCE(sum(quantity) FILTER (NOT is_later), 0) AS q0, COALESCE(sum(quantity) FILTER (is_later), 0) AS q1,
           COALESCE(sum(revenue) FILTER (NOT is_later), 0) AS r0, COALESCE(sum(revenue) FILTER (is_later), 0) AS r1,
           COALESCE(sum(margin) FILTER (NOT is_later), 0) AS m0, COALESCE(sum(margin) FILTER (is_later), 0) AS m1,
           q0 > 0 AND q1 > 0 AS goes_on
    FROM years GROUP BY brand, sku
),
brands AS (
    SELECT brand, sum(r0) AS r0, sum(r1) AS r1, sum(m0) AS m0, sum(m1) AS m1,
           CAST(sum(q0) FILTER (goes_on) AS DOUBLE) AS u, CAST(sum(q1) FILTER (goes_on) AS DOUBLE) AS v,
           CAST(sum(m0) FILTER (goes_on) AS DOUBLE) AS m, CAST(sum(m1) FILTER (goes_on) AS DOUBLE) AS n,
           sum(CAST(q1 AS DOUBLE) * CAST(m0 AS DOUBLE) / q0) FILTER (goes_on) AS e,
           COALESCE(sum(m1 - m0) FILTER (NOT goes_on), 0) AS assortment
    FROM skus GROUP BY brand
)
SELECT brand, r0 AS earlier_revenue, r1 AS later_revenue, m0 AS earlier_margin, m1 AS later_margin,
       COALESCE(round((v - u) * m / u, 2), 0) AS volume_effect, COALESCE(round(e - v * m / u, 2), 0) AS mix_effect,
       COALESCE(round(n - e, 2), 0) AS price_effect, assortment AS assortment_effect
FROM brands
