-- uses: pair_scores
WITH directed AS (
    SELECT unnest([movie1, movie2]) AS movie_id, unnest([movie2, movie1]) AS similar_id,
           score, num_pairs
    FROM pair_scores
    WHERE score > 0.97 AND num_pairs > 50
)
SELECT directed.movie_id,
       row_number() OVER (PARTITION BY directed.movie_id
                          ORDER BY round(score, 9) DESC, num_pairs DESC, similar_id)::INTEGER AS place,
       similar_id, coalesce(title, 'Movie ID ' || similar_id) AS similar_title,
       score, num_pairs AS strength
FROM directed LEFT JOIN movie_titles ON movie_titles.movie_id = similar_id
QUALIFY place <= 10
