SELECT p.brand,
       CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(*) FILTER (WHERE CAST(s.balance AS INTEGER) = 0) AS BIGINT) AS stockout_snapshots,
       ROUND(count(*) FILTER (WHERE CAST(s.balance AS INTEGER) = 0) / count(*), 4) AS stockout_share,
       ROUND(avg(CAST(s.balance AS INTEGER)), 1) AS mean_balance
FROM erp_stock s JOIN erp_products p ON p.sku = s.sku
GROUP BY p.brand
