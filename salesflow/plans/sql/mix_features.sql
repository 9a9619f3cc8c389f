, past AS (SELECT * FROM fact WHERE order_date < DATE '2026-08-01'),
brands AS (SELECT customer_id, brand, sum(revenue) AS revenue FROM past GROUP BY ALL),
top AS (
    SELECT customer_id, CASE WHEN sum(revenue) <> 0 THEN max(revenue) / sum(revenue) END AS top_brand_share
    FROM brands GROUP BY customer_id
)
SELECT customer_id, count(DISTINCT sku) AS distinct_skus, count(DISTINCT category) AS distinct_categories,
       count(DISTINCT brand) AS distinct_brands, any_value(top_brand_share) AS top_brand_share
FROM past JOIN top USING (customer_id) GROUP BY customer_id
