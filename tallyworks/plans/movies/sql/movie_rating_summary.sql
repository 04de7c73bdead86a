SELECT movie_id, coalesce(title, 'Movie ID ' || movie_id) AS title, count(rating) AS rating_count,
       count(DISTINCT user_id) AS rater_count, avg(rating) AS mean_rating
FROM movie_ratings LEFT JOIN movie_titles USING (movie_id)
WHERE movie_id IS NOT NULL
GROUP BY ALL
