-- uses: retail_clean_orders
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       count(ship_date) AS shipped_count, quantile_cont(ship_date - order_date, 0.5) AS median_days,
       quantile_cont(ship_date - order_date, 0.9) AS p90_days,
       max(ship_date - order_date)::INTEGER AS max_days
FROM retail_clean_orders
GROUP BY ALL
