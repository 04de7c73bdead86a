-- uses: examined_requests
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, event_type, count(*) AS event_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 600000000) AS late_count
FROM examined_requests
WHERE reason IS NULL AND event_time IS NOT NULL
GROUP BY ALL
