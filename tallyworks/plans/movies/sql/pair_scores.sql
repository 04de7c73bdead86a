-- The cosine score of every pair of movies with a common user.
-- uses: rating_pairs
SELECT movie1, movie2,
       CASE WHEN sum(x * x) > 0 AND sum(y * y) > 0
            THEN sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) ELSE 0 END AS score,
       count(x * y) AS num_pairs
FROM rating_pairs
GROUP BY ALL
