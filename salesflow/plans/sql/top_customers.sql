SELECT customer_id, any_value(customer_name) AS customer_name, any_value(segment) AS segment,
       any_value(city) AS city, CAST(SUM(revenue) AS DECIMAL(18,2)) AS revenue
FROM fact GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 20
