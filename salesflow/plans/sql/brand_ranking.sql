, sums AS (
    SELECT brand, sum(revenue) AS revenue, sum(margin) AS margin,
           sum(CAST(revenue * 100 AS BIGINT)) AS cents, sum(CAST(margin * 100 AS BIGINT)) AS margin_cents,
           count(DISTINCT sku) AS skus, count(DISTINCT order_id) AS orders
    FROM fact GROUP BY ALL
),
whole AS (SELECT sum(cents) AS total FROM sums)
-- Quotients are rounded half away from zero in whole numbers.
SELECT brand, revenue, margin,
       CASE WHEN cents <> 0
            THEN sign(margin_cents) * sign(cents)
                 * ((2 * abs(margin_cents) * 10000 + abs(cents)) // (2 * abs(cents))) / 10000 END AS margin_ratio,
       CASE WHEN total <> 0
            THEN sign(cents) * sign(total) * ((2 * abs(cents) * 10000 + abs(total)) // (2 * abs(total))) / 10000 END AS share,
       skus, orders
FROM sums, whole
