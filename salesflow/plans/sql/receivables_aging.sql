WITH unpaid AS (
    SELECT erp_payments.status, CAST(amount AS DECIMAL(18,2)) AS amount, date_diff('day', CAST(due_on AS DATE), DATE '2026-08-31') AS days
    FROM erp_payments JOIN erp_orders USING (order_id)
    WHERE erp_payments.status IN ('open', 'defaulted') AND due_on IS NOT NULL AND erp_orders.status <> 'cancelled'
),
buckets(bucket, low, high) AS (
    VALUES ('not_due', -100000, 0), ('1_30', 1, 30), ('31_60', 31, 60), ('61_90', 61, 90), ('over_90', 91, 100000)
)
SELECT bucket, count(*) FILTER (status = 'open') AS open_payments,
       coalesce(sum(amount) FILTER (status = 'open'), 0) AS open_amount,
       count(*) FILTER (status = 'defaulted') AS defaulted_payments,
       coalesce(sum(amount) FILTER (status = 'defaulted'), 0) AS defaulted_amount
FROM buckets LEFT JOIN unpaid ON days BETWEEN low AND high
GROUP BY bucket
