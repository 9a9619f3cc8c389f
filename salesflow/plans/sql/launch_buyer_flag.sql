SELECT DISTINCT customer_id, 1 AS bought_launch
FROM fact JOIN erp_products p USING (sku)
WHERE order_date < DATE '2026-08-01'
  AND TRY_CAST(p.launched_on AS DATE) >= DATE '2026-08-01' - 120 AND TRY_CAST(p.launched_on AS DATE) < DATE '2026-08-01'
