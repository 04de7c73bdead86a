-- uses: typed_products
SELECT * EXCLUDE (line_no, repeated, flaw) FROM typed_products WHERE NOT repeated AND flaw IS NULL
