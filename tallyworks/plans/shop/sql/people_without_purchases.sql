SELECT person_id, name FROM people ANTI JOIN purchases ON person_id = customer_id
