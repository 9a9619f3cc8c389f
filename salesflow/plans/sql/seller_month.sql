, sums AS (
    SELECT CAST(seller_id AS BIGINT) AS seller_id, year, month,
           sum(revenue) AS revenue, sum(margin) AS margin,
           sum(CAST(revenue * 100 AS BIGINT)) AS cents,
           count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
    FROM fact GROUP BY ALL
),
sellers AS (
    SELECT CAST(seller_id AS BIGINT) AS seller_id, seller_name, region,
           CAST(CAST(monthly_target AS DECIMAL(18,2)) * 100 AS BIGINT) AS target_cents
    FROM crm_sellers
)
-- Quotients are rounded half away from zero in whole numbers.
SELECT seller_id, seller_name, region, year, month, revenue, margin,
       CASE WHEN target_cents <> 0
            THEN sign(cents) * ((2 * abs(cents) * 10000 + target_cents) // (2 * target_cents)) / 10000 END AS attainment,
       customers,
       sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100 AS avg_ticket
FROM sums JOIN sellers USING (seller_id)
