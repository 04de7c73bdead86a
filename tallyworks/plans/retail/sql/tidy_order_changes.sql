-- The order changes with cells trimmed and placeholders nulled.
SELECT line_no, changed_at,
       CASE WHEN trim(COLUMNS(* EXCLUDE (line_no, changed_at)), ' ')
                 NOT IN ('NULL', 'null', 'N/A', 'n/a', 'None', 'none', 'NaN', 'nan', 'na', '')
            THEN trim(COLUMNS(* EXCLUDE (line_no, changed_at)), ' ') END
FROM raw_order_updates
