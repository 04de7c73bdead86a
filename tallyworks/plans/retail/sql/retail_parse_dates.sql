-- uses: cell_dates
SELECT column_name, coalesce(layout, if(cell IS NULL, 'missing', 'unreadable')) AS layout,
       count(*) AS cell_count, count(*) FILTER (ambiguous) AS ambiguous_count,
       min(as_date) AS first_date, max(as_date) AS last_date
FROM tidy_cells LEFT JOIN cell_dates USING (cell)
WHERE source != 'changes'
  AND column_name IN ('signup_date', 'created_date', 'order_date', 'ship_date')
GROUP BY ALL
