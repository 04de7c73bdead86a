-- Each export gets one extra row without a line number, so that an empty one is listed too.
WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL AS line_no)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_products', *
    FROM (FROM raw_products UNION ALL BY NAME SELECT NULL AS line_no)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'raw_orders', *
    FROM (FROM raw_orders UNION ALL BY NAME SELECT NULL AS line_no)
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
), examined AS (
    SELECT *, trim(cell, ' ')
              IN ('NULL', 'null', 'N/A', 'n/a', 'None', 'none', 'NaN', 'nan', 'na', '') AS placeholder
    FROM cells
)
SELECT table_name, column_name, count(line_no) AS row_count,
       count(line_no) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (placeholder) AS placeholder_count,
       count(*) FILTER (NOT placeholder AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count
FROM examined
GROUP BY ALL
