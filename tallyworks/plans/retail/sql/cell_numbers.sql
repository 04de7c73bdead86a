-- How each distinct cell reads as a number of each kind.
-- uses: tidy_cells
WITH stripped AS (
    SELECT DISTINCT cell, regexp_replace(replace(cell, '$', ''), ',([0-9]{3})', '\1', 'g') AS money
    FROM tidy_cells
), spellings AS (
    SELECT cell, list_transform(
        [cell, money, regexp_replace(money, '^([0-9]+),([0-9]{2})$', '\1.\2'),
         regexp_replace(cell, '[^0-9.]', '', 'g')],
        lambda text: regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS texts
    FROM stripped
), readings AS (
    SELECT cell, texts[1] AS plain, list_transform(texts, lambda text:
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(text AS DOUBLE))
             THEN TRY_CAST(text AS DOUBLE) END) AS numbers
    FROM spellings
)
SELECT cell,
       CASE WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(regexp_extract(plain, '^-?') || '0'
                          || regexp_extract(plain, '^[+-]?([0-9]*)', 1) AS INTEGER)
       END AS as_integer,
       numbers[1] AS as_number, numbers[2] AS as_money, numbers[3] AS as_price,
       numbers[4] AS as_measure
FROM readings
