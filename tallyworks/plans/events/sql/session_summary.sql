WITH paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time))
              OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT * FROM event_requests WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000000)
              OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM paused
)
SELECT user_id, session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(*) FILTER (path = '/event/order') AS order_count
FROM numbered
GROUP BY ALL
