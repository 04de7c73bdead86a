-- The latest valid change of each order.
-- uses: typed_orders
SELECT * EXCLUDE (line_no, repeated, flaw)
FROM typed_orders
WHERE changed_at IS NOT NULL AND flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, line_no DESC) = 1
