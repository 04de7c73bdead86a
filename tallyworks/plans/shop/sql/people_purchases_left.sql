SELECT person_id, name, customer_id, order_id, amount
FROM people LEFT JOIN purchases ON person_id = customer_id
