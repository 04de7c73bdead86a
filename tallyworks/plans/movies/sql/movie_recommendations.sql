-- uses: movie_neighbors_all
WITH seen AS (
    SELECT user_id, movie_id, avg(rating) AS rating
    FROM movie_ratings WHERE user_id IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT user_id, similar_id AS movie_id, sum(rating * score) AS weight, count(*) AS support
    FROM seen JOIN movie_neighbors_all USING (movie_id)
    WHERE rating IS NOT NULL
    GROUP BY user_id, similar_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, weight, support
FROM candidates ANTI JOIN seen USING (user_id, movie_id)
QUALIFY place <= 10
