-- How each distinct cell reads as a flag and in title case, with and without its quotes.
-- uses: tidy_cells
WITH titled AS (
    SELECT cell, list_transform([cell, replace(cell, '"', '')], lambda text:
        array_to_string(list_transform(string_split(text, ' '),
                                       lambda word: upper(word[1]) || lower(word[2:])), ' ')) AS titles
    FROM (SELECT DISTINCT cell FROM tidy_cells)
)
SELECT cell, titles[1] AS as_title, titles[2] AS as_name,
       CASE WHEN upper(cell) IN ('TRUE', 'YES', 'Y', '1') THEN true
            WHEN upper(cell) IN ('FALSE', 'NO', 'N', '0') THEN false END AS as_flag
FROM titled
