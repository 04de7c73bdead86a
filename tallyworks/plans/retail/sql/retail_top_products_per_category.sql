-- uses: retail_clean_orders, retail_inventory_health
SELECT category, rank() OVER (PARTITION BY category ORDER BY units_sold DESC)::INTEGER AS place,
       product_id, product_name, units_sold, stock_status
FROM (SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM retail_clean_orders GROUP BY ALL)
JOIN retail_inventory_health USING (product_id)
QUALIFY place <= 3
