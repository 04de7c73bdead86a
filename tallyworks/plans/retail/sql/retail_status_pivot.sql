-- uses: retail_clean_orders
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (order_status = 'PENDING') AS pending,
       count(*) FILTER (order_status = 'PROCESSING') AS processing,
       count(*) FILTER (order_status = 'SHIPPED') AS shipped,
       count(*) FILTER (order_status = 'DELIVERED') AS delivered,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (order_status = 'RETURNED') AS returned,
       count(*) FILTER (order_status IS NULL) AS no_status
FROM retail_clean_orders
GROUP BY ALL
