SELECT customer_id, sum(amount::DOUBLE) AS total_spend
FROM purchases
GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST
LIMIT 1
