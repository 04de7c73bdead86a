SELECT customer_id, count(*) AS purchase_count, sum(amount::DOUBLE) AS total_amount,
       max(purchase_date) AS last_purchase_date
FROM purchases
GROUP BY customer_id
