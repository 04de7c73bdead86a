-- uses: retail_clean_orders
SELECT order_status, count(*) AS order_count,
       round(10000 * order_count / (SELECT count(*) FROM retail_clean_orders)) / 100 AS pct_of_total,
       round(fsum(total_amount), 2) AS total_value
FROM retail_clean_orders
GROUP BY order_status
