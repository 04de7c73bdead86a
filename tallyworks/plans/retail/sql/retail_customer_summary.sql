-- uses: retail_clean_orders
SELECT account.customer_id, count(order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, fsum(total_amount) AS lifetime_spend,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN order_count = 0 THEN 'No Orders'
            WHEN order_count = 1 THEN 'One-Time Buyer'
            WHEN order_count <= 5 THEN 'Occasional Buyer'
            ELSE 'Loyal Buyer' END AS buyer_segment
FROM (SELECT DISTINCT customer_id FROM retail_clean_customers) account
LEFT JOIN retail_clean_orders sale ON sale.customer_id = account.customer_id::VARCHAR
GROUP BY account.customer_id
