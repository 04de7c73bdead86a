-- uses: session_summary
SELECT make_timestamp(epoch_us(started_at))::DATE AS day, count(*) AS session_count,
       avg((order_count > 0)::INTEGER) AS ordering_share,
       avg((event_count = 1)::INTEGER) AS single_event_share,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds
FROM session_summary
GROUP BY ALL
