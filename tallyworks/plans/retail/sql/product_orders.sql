-- Each clean order with its product's category.
-- uses: retail_clean_orders
SELECT retail_clean_orders.*, category
FROM retail_clean_orders JOIN retail_clean_products USING (product_id)
