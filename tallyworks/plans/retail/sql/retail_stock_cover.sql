-- uses: standing_orders
WITH recent AS (
    FROM standing_orders WHERE order_date > (SELECT max(order_date) - 90 FROM retail_clean_orders)
)
SELECT product_id, product_name, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS recent_units,
       stock_quantity / (sum(quantity) / 90) AS days_of_cover
FROM retail_clean_products LEFT JOIN recent USING (product_id)
GROUP BY product_id, product_name, stock_quantity
