SELECT sku, description, category, brand, scent_family, CAST(unit_cost AS DECIMAL(18,2)) AS unit_cost,
       CAST(list_price AS DECIMAL(18,2)) AS list_price, TRY_CAST(launched_on AS DATE) AS launched_on,
       is_active <> 'S' AS is_discontinued
FROM erp_products
