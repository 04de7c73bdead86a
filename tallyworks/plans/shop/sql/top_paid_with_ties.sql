SELECT department, person_id, name, salary
FROM people
QUALIFY salary IS NOT DISTINCT FROM max(salary) OVER (PARTITION BY department)
