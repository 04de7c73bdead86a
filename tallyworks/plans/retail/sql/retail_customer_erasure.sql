-- uses: retail_clean_orders
WITH accounts AS (
    SELECT customer_id, bool_and(is_active IS FALSE) AS erased, count(*) AS rows_before
    FROM retail_clean_customers GROUP BY customer_id
), placed AS (
    SELECT customer_id::INTEGER AS customer_id, count(*) AS orders FROM retail_clean_orders GROUP BY 1
)
SELECT customer_id, erased, rows_before, coalesce(orders, 0) AS orders_before,
       if(erased, 0, rows_before) AS rows_after, if(erased, 0, orders_before) AS orders_after
FROM accounts LEFT JOIN placed USING (customer_id)
