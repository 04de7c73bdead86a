SELECT DISTINCT ON (department) department, person_id, name, salary
FROM people
ORDER BY salary DESC NULLS LAST, person_id
