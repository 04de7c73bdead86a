-- uses: examined_requests
WITH once AS (
    SELECT *, count(*) AS deliveries, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS seconds
    FROM examined_requests GROUP BY ALL
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS request_count,
       (sum(deliveries) - count(*))::BIGINT AS copy_count, count(reason) AS rejected_count,
       avg(seconds) AS avg_delay_seconds, max(seconds) AS max_delay_seconds
FROM once
GROUP BY ALL
