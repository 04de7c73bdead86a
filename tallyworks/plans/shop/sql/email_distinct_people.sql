SELECT DISTINCT ON (email) email, person_id, name FROM people ORDER BY person_id
