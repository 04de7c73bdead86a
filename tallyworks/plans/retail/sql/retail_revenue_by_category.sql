-- uses: product_orders
SELECT category, count(*) AS total_orders, sum(quantity)::BIGINT AS units_sold,
       round(fsum(total_amount), 2) AS total_revenue, round(favg(total_amount), 2) AS avg_order_value
FROM product_orders
GROUP BY ALL
