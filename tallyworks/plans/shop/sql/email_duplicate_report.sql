SELECT email, count(*) AS occurrences, count(*) > 1 AS is_duplicate FROM people GROUP BY email
