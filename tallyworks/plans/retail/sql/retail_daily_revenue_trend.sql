-- uses: product_orders
SELECT category, order_date, round(amount, 2) AS revenue,
       round(sum(amount) OVER by_day, 2) AS running_revenue,
       round(amount - lag(amount) OVER by_day, 2) AS revenue_change,
       sum(amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS seven_day_avg
FROM (SELECT category, order_date, fsum(coalesce(total_amount, 0)) AS amount
      FROM product_orders GROUP BY ALL)
WINDOW by_day AS (PARTITION BY category ORDER BY order_date)
