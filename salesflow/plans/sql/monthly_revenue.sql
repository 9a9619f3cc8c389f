, sums AS (
    SELECT year, month, sum(revenue) AS revenue, sum(margin) AS margin,
           sum(CAST(revenue * 100 AS BIGINT)) AS cents, sum(CAST(margin * 100 AS BIGINT)) AS margin_cents,
           count(DISTINCT order_id) AS orders
    FROM fact GROUP BY ALL
)
-- Quotients are rounded half away from zero in whole numbers.
SELECT year, month, month IN (4, 6, 10) AS is_peak_month, revenue, margin,
       CASE WHEN cents <> 0
            THEN sign(margin_cents) * sign(cents)
                 * ((2 * abs(margin_cents) * 10000 + abs(cents)) // (2 * abs(cents))) / 10000 END AS margin_ratio,
       orders,
       sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100 AS avg_ticket
FROM sums
