-- uses: retail_clean_orders
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       sum(quantity)::BIGINT AS units_sold, round(fsum(total_amount), 2) AS monthly_revenue
FROM retail_clean_orders
GROUP BY ALL
