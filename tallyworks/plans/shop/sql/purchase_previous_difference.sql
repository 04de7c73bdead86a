SELECT customer_id, order_id, purchase_date, amount, lag(amount) OVER in_time AS previous_amount,
       amount::DOUBLE - previous_amount::DOUBLE AS amount_difference
FROM purchases
WINDOW in_time AS (PARTITION BY customer_id
                   ORDER BY purchase_date NULLS FIRST, order_id NULLS FIRST, amount NULLS FIRST)
