-- uses: typed_orders
SELECT * EXCLUDE (line_no, changed_at, repeated, flaw)
FROM typed_orders
WHERE changed_at IS NULL AND NOT repeated AND flaw IS NULL
