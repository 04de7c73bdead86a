-- The id and name on each line of the names file that isn't blank.
WITH fields AS (
    SELECT regexp_extract(line, '^(?:"([^"]*)"|([^ ]*))(?: (?:"([^"]*)"|([^ ]*)))?',
                          ['quoted_id', 'id', 'quoted_name', 'name']) AS field
    FROM hero_names
    WHERE regexp_matches(line, '[^[:space:]]')
)
SELECT CASE WHEN regexp_full_match(field.quoted_id || field.id, '[+-]?[0-9]+')
            THEN TRY_CAST(field.quoted_id || field.id AS BIGINT) END AS hero_id,
       nullif(field.quoted_name || field.name, '') AS name
FROM fields
