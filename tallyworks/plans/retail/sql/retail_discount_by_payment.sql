-- uses: retail_clean_orders
SELECT payment_method, count(*) AS order_count, round(favg(discount_pct), 1) AS avg_discount_pct,
       round(favg(total_amount), 2) AS avg_order_value, round(fsum(total_amount), 2) AS total_revenue
FROM retail_clean_orders
WHERE payment_method IS NOT NULL
GROUP BY ALL
