-- uses: retail_clean_products
SELECT product_id, product_name, category, brand, round(price, 2) AS price, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'Out of Stock'
            WHEN stock_quantity BETWEEN 1 AND 9 THEN 'Critical — Reorder Now'
            WHEN stock_quantity BETWEEN 10 AND 49 THEN 'Low Stock'
            ELSE 'OK' END AS stock_status
FROM retail_clean_products
