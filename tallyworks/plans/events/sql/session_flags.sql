SELECT request_id, user_id, event_time,
       lag(event_time) OVER (PARTITION BY user_id
                             ORDER BY event_time NULLS FIRST, request_id) AS prev_time,
       if(epoch_us(event_time) - epoch_us(prev_time) > 1800000000, 1, 0) AS new_session
FROM event_requests
