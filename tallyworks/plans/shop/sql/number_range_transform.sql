SELECT n, n * n AS squared, 2 * n AS doubled, 'num_' || n AS label
FROM (SELECT row_number() OVER () AS n FROM purchases)
WHERE n % 2 = 0 AND n > 5
