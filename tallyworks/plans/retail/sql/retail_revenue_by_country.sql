-- uses: customer_orders
SELECT country, count(DISTINCT customer_id) AS customer_count, count(*) AS total_orders,
       round(fsum(total_amount), 2) AS total_revenue, round(favg(total_amount), 2) AS avg_order_value
FROM customer_orders
GROUP BY ALL
