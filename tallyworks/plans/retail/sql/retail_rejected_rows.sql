-- uses: typed_customers, typed_products, typed_orders
SELECT table_name, line_no, if(repeated, 'duplicate', flaw) AS reason
FROM (SELECT 'customers' AS table_name, line_no, repeated, flaw FROM typed_customers
      UNION ALL SELECT 'products', line_no, repeated, flaw FROM typed_products
      UNION ALL SELECT 'orders', line_no, repeated, flaw FROM typed_orders WHERE changed_at IS NULL)
WHERE reason IS NOT NULL
