SELECT customer_id, order_id, purchase_date, amount,
       avg(amount::DOUBLE) OVER (in_time ROWS 6 PRECEDING) AS rolling_7_avg
FROM purchases
WINDOW in_time AS (PARTITION BY customer_id
                   ORDER BY purchase_date NULLS FIRST, order_id NULLS FIRST, amount NULLS FIRST)
