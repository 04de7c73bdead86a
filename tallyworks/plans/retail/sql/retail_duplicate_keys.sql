-- uses: tidy_customers, tidy_products, tidy_orders
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT cells) AS version_count,
       min(line_no) AS first_line_no
FROM (SELECT 'customers' AS table_name, customer_id AS key_text, line_no,
             list_value(*COLUMNS(* EXCLUDE line_no)) AS cells
      FROM tidy_customers
      UNION ALL
      SELECT 'products', product_id, line_no, list_value(*COLUMNS(* EXCLUDE line_no))
      FROM tidy_products
      UNION ALL
      SELECT 'orders', order_id, line_no, list_value(*COLUMNS(* EXCLUDE line_no))
      FROM tidy_orders)
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
