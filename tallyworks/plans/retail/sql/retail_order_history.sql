-- uses: typed_orders
SELECT * EXCLUDE (line_no, changed_at, repeated, flaw), changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to
FROM typed_orders
WHERE flaw IS NULL AND (changed_at IS NOT NULL OR NOT repeated)
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, line_no)
QUALIFY valid_from IS NOT NULL OR valid_to IS NOT NULL
