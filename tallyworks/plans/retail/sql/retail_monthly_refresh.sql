-- uses: retail_orders_upsert
WITH changed_dates AS (
    SELECT order_date FROM winning_order_changes
    UNION SELECT order_date FROM retail_clean_orders SEMI JOIN winning_order_changes USING (order_id)
), report AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
           sum(quantity)::BIGINT AS units_sold, round(fsum(total_amount), 2) AS monthly_revenue
    FROM retail_orders_upsert
    GROUP BY ALL
)
SELECT *, order_month IN (SELECT date_trunc('month', order_date)::DATE FROM changed_dates) AS refreshed
FROM report
