WITH p AS (
    SELECT CAST(amount AS DECIMAL(18,2)) AS amount, CAST(net_amount AS DECIMAL(18,2)) AS net_amount, status,
           CASE WHEN regexp_matches(due_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(due_on, '%Y-%m-%d')::DATE END AS due_on,
           CASE WHEN regexp_matches(paid_on, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(paid_on, '%Y-%m-%d')::DATE END AS paid_on
    FROM erp_payments
    WHERE order_id IN (SELECT order_id FROM erp_orders WHERE status <> 'cancelled')
)
SELECT CAST(year(due_on) AS INTEGER) AS due_year, CAST(month(due_on) AS INTEGER) AS due_month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(ROUND(SUM(amount), 2) AS DECIMAL(18,2)) AS amount_due,
       CAST(ROUND(SUM(CASE WHEN status IN ('paid', 'paid_late') THEN amount ELSE 0 END), 2) AS DECIMAL(18,2)) AS amount_received,
       ROUND(avg(CASE WHEN status IN ('paid', 'paid_late') AND date_diff('day', due_on, paid_on) > 0
                      THEN date_diff('day', due_on, paid_on) END), 1) AS mean_days_late,
       CAST(ROUND(SUM(amount - net_amount), 2) AS DECIMAL(18,2)) AS fees
FROM p WHERE due_on IS NOT NULL
GROUP BY 1, 2
