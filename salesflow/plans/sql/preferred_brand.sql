SELECT customer_id, brand, brand_revenue FROM (
    SELECT customer_id, brand, sum(revenue) AS brand_revenue,
           row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, brand) AS place
    FROM fact GROUP BY customer_id, brand)
WHERE place = 1
