-- uses: retail_clean_orders
SELECT list_filter([0, 5, 10, 20, 50, 100], lambda top: discount_pct <= top)[1] AS discount_up_to,
       count(*) AS order_count, avg(quantity) AS avg_quantity,
       round(fsum(total_amount), 2) AS ordered_value,
       round(fsum(total_amount) FILTER (undone IS NOT TRUE), 2) AS standing_revenue,
       count(*) FILTER (undone) / count(*) AS undone_share
FROM (SELECT *, order_status IN ('CANCELLED', 'RETURNED') AS undone FROM retail_clean_orders)
GROUP BY ALL
