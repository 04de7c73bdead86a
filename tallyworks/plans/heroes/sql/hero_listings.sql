-- Every id on a line that starts with one, next to that first id.
WITH parsed AS (
    SELECT list_transform(string_split(line, ' '), lambda piece:
        CASE WHEN regexp_full_match(piece, '[0-9]+') THEN TRY_CAST(piece AS BIGINT) END) AS ids
    FROM hero_lines
)
SELECT * FROM (SELECT ids[1] AS hero, unnest(ids) AS listed FROM parsed)
WHERE hero IS NOT NULL AND listed IS NOT NULL
