WITH valid AS (
    SELECT p.method, p.status, CAST(p.due_on AS DATE) AS due_on, CAST(p.paid_on AS DATE) AS paid_on,
           CAST(p.net_amount AS DECIMAL(18,2)) AS net_amount, CAST(p.paid_on AS DATE) - CAST(p.due_on AS DATE) AS delay
    FROM erp_payments p JOIN erp_orders o ON o.order_id = p.order_id
    WHERE o.status <> 'cancelled' AND p.due_on IS NOT NULL
),
history AS (FROM valid WHERE due_on <= DATE '2026-08-31' - 90),
still_due AS (SELECT *, DATE '2026-08-31' - due_on AS past FROM valid WHERE status = 'open' AND paid_on IS NULL),
days AS (SELECT CAST(range AS INTEGER) AS i, DATE '2026-08-31' + CAST(range AS INTEGER) AS day FROM range(1, 31)),
kinds AS (SELECT method, past, sum(net_amount) AS amount FROM still_due GROUP BY ALL),
chances AS (
    SELECT d.day, k.amount, count(*) FILTER (h.delay = k.past + d.i) AS arrived,
           count(*) FILTER (h.delay IS NULL OR h.delay > k.past) AS possible
    FROM days d CROSS JOIN kinds k JOIN history h ON h.method = k.method GROUP BY d.day, k.method, k.past, k.amount
)
SELECT day, COALESCE((SELECT sum(net_amount) FROM still_due s WHERE s.due_on = d.day), 0) AS due_amount,
       COALESCE((SELECT sum(CAST(amount AS DOUBLE) * arrived / possible) FROM chances c WHERE c.day = d.day AND possible > 0), 0) AS expected_amount
FROM days d
