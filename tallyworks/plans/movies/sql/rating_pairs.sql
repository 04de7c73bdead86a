-- Every two rows of one user with different movies.
SELECT a.movie_id AS movie1, b.movie_id AS movie2, a.rating::DOUBLE AS x, b.rating::DOUBLE AS y,
       greatest(a.rated_at, b.rated_at) AS completed_at
FROM movie_ratings a JOIN movie_ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
