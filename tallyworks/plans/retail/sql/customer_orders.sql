-- Each clean customer row with the amount of every order under its id.
-- uses: retail_clean_orders
SELECT buyer.*, total_amount
FROM retail_clean_customers buyer
JOIN retail_clean_orders sale ON sale.customer_id = buyer.customer_id::VARCHAR
