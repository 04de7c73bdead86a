-- uses: retail_clean_orders
SELECT order_id, quantity, unit_price, discount_pct, total_amount,
       quantity * unit_price * (1 - discount_pct::DOUBLE / 100) AS expected_amount
FROM retail_clean_orders
WHERE abs(total_amount - expected_amount) > 0.015
