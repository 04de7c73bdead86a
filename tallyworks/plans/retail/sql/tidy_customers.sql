-- The customer export with cells trimmed and placeholders nulled.
SELECT line_no,
       CASE WHEN trim(COLUMNS(* EXCLUDE line_no), ' ')
                 NOT IN ('NULL', 'null', 'N/A', 'n/a', 'None', 'none', 'NaN', 'nan', 'na', '')
            THEN trim(COLUMNS(* EXCLUDE line_no), ' ') END
FROM raw_customers
