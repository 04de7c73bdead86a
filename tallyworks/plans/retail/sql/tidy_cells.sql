-- Every tidied cell of the exports and of the order changes.
-- uses: tidy_customers, tidy_products, tidy_orders, tidy_order_changes
SELECT 'customers' AS source, column_name, cell
FROM tidy_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'products', column_name, cell
FROM tidy_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'orders', column_name, cell
FROM tidy_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
UNION ALL
SELECT 'changes', column_name, cell
FROM tidy_order_changes
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no, changed_at))))
