-- uses: typed_customers
SELECT * EXCLUDE (line_no, repeated, flaw) FROM typed_customers WHERE NOT repeated AND flaw IS NULL
