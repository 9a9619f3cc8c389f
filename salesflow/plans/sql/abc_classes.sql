, per AS (SELECT sku, sum(revenue) AS revenue FROM fact GROUP BY sku),
run AS (
    SELECT sku, revenue, sum(revenue) OVER (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING) AS upto,
           sum(revenue) OVER () AS total
    FROM per
)
SELECT sku, revenue, upto / total AS cum_share,
       CASE WHEN upto * 100 <= total * 80 THEN 'A' WHEN upto * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM run
