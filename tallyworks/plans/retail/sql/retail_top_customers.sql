-- uses: customer_orders
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, country,
       count(*) AS order_count, round(fsum(total_amount), 2) AS lifetime_spend, loyalty_points
FROM customer_orders
GROUP BY customer_id, first_name, last_name, email, country, loyalty_points
ORDER BY lifetime_spend DESC NULLS LAST, customer_id, full_name, email
LIMIT 10
