SELECT brand, sum(revenue) AS revenue, row_number() OVER (ORDER BY sum(revenue) DESC, brand) AS rank
FROM fact GROUP BY brand
