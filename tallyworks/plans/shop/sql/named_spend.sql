SELECT person_id, name, sum(amount::DOUBLE) AS total_spend
FROM people JOIN purchases ON person_id = customer_id
GROUP BY ALL
