-- Each distinct cell that is a date, read in the first layout that fits.
-- uses: tidy_cells
WITH layouts(precedence, layout) AS (
    VALUES (1, 'yyyy-MM-dd'), (2, 'yyyy/MM/dd'), (3, 'MM-dd-yyyy'), (4, 'dd-MM-yyyy'),
           (5, 'MM/dd/yyyy')
), attempts AS (
    SELECT cell, precedence, layout,
           [try_strptime(cell, '%Y-%m-%d'), try_strptime(cell, '%Y/%m/%d'),
            try_strptime(cell, '%m-%d-%Y'), try_strptime(cell, '%d-%m-%Y'),
            try_strptime(cell, '%m/%d/%Y')][precedence]::DATE AS as_date
    FROM (SELECT DISTINCT cell FROM tidy_cells)
    JOIN layouts ON regexp_replace(cell, '[0-9]', '9', 'g') = regexp_replace(layout, '[yMd]', '9', 'g')
)
SELECT cell, arg_min(layout, precedence) AS layout, arg_min(as_date, precedence) AS as_date,
       count(DISTINCT as_date) > 1 AS ambiguous
FROM attempts
WHERE as_date >= DATE '0001-01-01'
GROUP BY cell
