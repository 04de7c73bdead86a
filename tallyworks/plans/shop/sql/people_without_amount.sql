SELECT person_id, name
FROM people LEFT JOIN purchases ON person_id = customer_id
WHERE amount IS NULL
