-- uses: retail_clean_orders
WITH buyers AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM retail_clean_orders GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size FROM buyers GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM retail_clean_orders JOIN buyers USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
