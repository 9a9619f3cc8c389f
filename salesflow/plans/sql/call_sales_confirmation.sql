, accepted AS (
    SELECT CAST(TRY_CAST(trim(customer_id) AS DOUBLE) AS BIGINT) AS customer_id, seller_name, status,
           COALESCE(comment, '') AS comment, TRY_CAST(as_of AS DATE) AS as_of, submitted_at
    FROM call_submissions
    WHERE regexp_full_match(trim(customer_id), '[0-9]+(\.0*)?') AND seller_name <> ''
      AND status IN ('sold', 'considering', 'not_interested', 'no_answer')
      AND length(COALESCE(comment, '')) <= 500
      AND regexp_full_match(as_of, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(as_of AS DATE) IS NOT NULL
),
calls AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY customer_id, as_of ORDER BY submitted_at DESC, status, comment) = 1
),
bought AS (
    SELECT c.customer_id, c.as_of, c.status, count(f.item_id) > 0 AS is_buyer, COALESCE(sum(f.revenue), 0) AS revenue
    FROM calls c LEFT JOIN fact f ON f.customer_id = c.customer_id AND f.order_date BETWEEN c.as_of AND c.as_of + 6
    GROUP BY ALL
)
SELECT as_of, status, count(*) AS calls, count(*) FILTER (is_buyer) AS buyers,
       (2 * count(*) FILTER (is_buyer) * 10000 + count(*)) // (2 * count(*)) / 10000 AS buyer_rate,
       sum(revenue) AS revenue, (SELECT max(order_date) FROM fact) >= as_of + 6 AS is_complete
FROM bought GROUP BY as_of, status
