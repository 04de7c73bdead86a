-- uses: retail_customer_summary
SELECT buyer_segment, count(*) AS customer_count, round(favg(lifetime_spend), 2) AS avg_lifetime_spend
FROM retail_customer_summary
WHERE order_count > 0
GROUP BY ALL
