-- uses: retail_clean_orders
SELECT unnest(['customers', 'orders', 'products']) AS table_name,
       unnest([(SELECT count(*) FROM retail_clean_customers),
               (SELECT count(*) FROM retail_clean_orders),
               (SELECT count(*) FROM retail_clean_products)]) AS record_count
