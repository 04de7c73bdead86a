WITH usable AS (
    SELECT *, rated_at >= epoch(TIMESTAMP '2024-07-01') AS later FROM movie_ratings
    WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 1 AND 5
), training AS (
    FROM usable WHERE NOT later
), settings AS (
    SELECT min_score::DOUBLE AS min_score, unnest([25, 50]) AS min_pairs
    FROM (SELECT unnest([0.95, 0.97, 0.98]) AS min_score)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n,
           sum(a.rating * b.rating)
               / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS score
    FROM training a JOIN training b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY ALL
), neighbours AS (
    FROM settings JOIN pairs ON score > min_score AND n > min_pairs
    QUALIFY row_number() OVER (PARTITION BY min_score, min_pairs, movie_id
                               ORDER BY round(score, 9) DESC, n DESC, similar_id) <= 10
), candidates AS (
    SELECT min_score, min_pairs, user_id, similar_id AS movie_id, sum(rating * score) AS weight
    FROM (SELECT user_id, movie_id, avg(rating) AS rating FROM training GROUP BY ALL)
    JOIN neighbours USING (movie_id)
    GROUP BY 1, 2, 3, 4
), lists AS (
    SELECT *, row_number() OVER (PARTITION BY min_score, min_pairs, user_id
                                 ORDER BY round(weight, 9) DESC, movie_id) AS place
    FROM candidates ANTI JOIN training USING (user_id, movie_id)
    QUALIFY place <= 10
), likes AS (
    SELECT user_id, list(DISTINCT movie_id) AS liked
    FROM (FROM usable WHERE later AND rating >= 4) ANTI JOIN training USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM training)
    GROUP BY user_id
), served AS (
    SELECT min_score, min_pairs, user_id, max(len(liked)) AS n_liked,
           count(*) FILTER (list_contains(liked, movie_id)) AS hits,
           min(place) FILTER (list_contains(liked, movie_id)) AS first_hit
    FROM lists JOIN likes USING (user_id)
    GROUP BY 1, 2, 3
)
SELECT min_score, min_pairs, judged_users, count(user_id) AS served_users,
       count(first_hit) AS hit_users,
       coalesce(sum(hits / 10), 0) / nullif(judged_users, 0) AS precision_at_10,
       coalesce(sum(hits / n_liked), 0) / nullif(judged_users, 0) AS recall_at_10,
       coalesce(sum(1 / first_hit), 0) / nullif(judged_users, 0) AS reciprocal_rank
FROM (SELECT *, (SELECT count(*) FROM likes) AS judged_users FROM settings)
LEFT JOIN served USING (min_score, min_pairs)
GROUP BY 1, 2, 3
