-- uses: stream_event_dedup
WITH steps AS (
    SELECT user_id, event_type, message AS from_message, lead(message) OVER timeline AS next_message,
           CASE WHEN lead(epoch_us(event_time)) OVER timeline - epoch_us(event_time) <= 1800e6
                THEN lead(event_type) OVER timeline ELSE 'exit' END AS outcome
    FROM stream_event_dedup
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, request_id)
)
SELECT from_message, outcome, CASE WHEN outcome = 'navigation' THEN next_message END AS to_message,
       count(*) AS move_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_message) AS share
FROM steps
WHERE event_type = 'navigation'
GROUP BY 1, 2, 3
