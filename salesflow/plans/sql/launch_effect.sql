, launched AS (
    SELECT sku, description, brand, TRY_CAST(launched_on AS DATE) AS launched_on FROM erp_products
),
sums AS (
    SELECT f.sku, l.description, l.brand, l.launched_on,
           COALESCE(sum(revenue) FILTER (WHERE order_date - launched_on BETWEEN 0 AND 120), 0) AS launch_revenue,
           COALESCE(sum(revenue) FILTER (WHERE order_date - launched_on > 120), 0) AS after_revenue,
           sum(revenue) AS total_revenue
    FROM fact f JOIN launched l ON l.sku = f.sku
    WHERE l.launched_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN total_revenue <> 0 THEN round(launch_revenue / total_revenue, 4) END AS launch_share FROM sums
