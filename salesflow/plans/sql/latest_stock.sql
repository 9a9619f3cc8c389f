SELECT sku, snapshot_date, balance, is_stockout FROM (
    SELECT CASE WHEN regexp_matches(snapshot_date, '^\d{4}-\d{2}-\d{2}$')
                THEN try_strptime(snapshot_date, '%Y-%m-%d')::DATE END AS snapshot_date,
           sku, CAST(balance AS INTEGER) AS balance, CAST(balance AS INTEGER) = 0 AS is_stockout,
           row_number() OVER (PARTITION BY sku ORDER BY snapshot_date DESC NULLS LAST) AS rn
    FROM erp_stock) WHERE rn = 1
