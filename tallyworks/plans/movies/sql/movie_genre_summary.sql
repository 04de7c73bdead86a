WITH genres AS (
    SELECT DISTINCT movie_id, trim(unnest(string_split(genres, ',')), ' ') AS genre FROM movie_titles
)
SELECT genre, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count,
       avg(rating) AS mean_rating
FROM movie_ratings JOIN genres USING (movie_id)
WHERE rating IS NOT NULL AND genre != ''
GROUP BY genre
