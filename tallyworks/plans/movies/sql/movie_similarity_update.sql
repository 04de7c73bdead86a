-- uses: pair_scores
WITH touched AS (
    SELECT movie1, movie2,
           count(x * y) FILTER (completed_at IS NULL OR completed_at < 1733011200) AS old_num_pairs
    FROM rating_pairs
    GROUP BY ALL
    HAVING max(completed_at) >= 1733011200
)
SELECT * FROM pair_scores JOIN touched USING (movie1, movie2)
