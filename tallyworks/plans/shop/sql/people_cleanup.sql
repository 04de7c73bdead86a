WITH kept AS (
    SELECT * FROM people
    QUALIFY row_number() OVER (PARTITION BY name, age, city ORDER BY person_id) = 1
), filled AS (
    SELECT person_id, coalesce(name, 'Unknown') AS name,
           coalesce(age, trunc(avg(age) OVER ())::BIGINT) AS age, city
    FROM kept
)
SELECT * FROM filled WHERE age > 30
