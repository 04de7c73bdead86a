-- uses: stream_event_dedup
SELECT sale.request_id, sale.user_id, sale.event_time, count(visit.request_id) AS navigation_count,
       last(visit.request_id ORDER BY visit.event_time, visit.request_id) AS last_navigation_id,
       last(visit.message ORDER BY visit.event_time, visit.request_id) AS last_message
FROM (FROM stream_event_dedup WHERE event_type = 'order') sale
LEFT JOIN (FROM stream_event_dedup WHERE event_type = 'navigation') visit
       ON visit.user_id = sale.user_id
      AND visit.event_time BETWEEN sale.event_time - INTERVAL 30 MINUTES AND sale.event_time
WHERE sale.user_id IS NOT NULL AND sale.event_time IS NOT NULL
GROUP BY ALL
