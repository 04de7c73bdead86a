SELECT customer_id, order_id, purchase_date, amount,
       sum(amount::DOUBLE) OVER (PARTITION BY customer_id
                                 ORDER BY purchase_date NULLS FIRST) AS running_total
FROM purchases
