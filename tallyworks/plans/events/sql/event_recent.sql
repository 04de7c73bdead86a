-- uses: logged_events
SELECT row_number() OVER (ORDER BY received_at DESC, request_id DESC)::INTEGER AS place,
       request_id, received_at, event_type, log_line
FROM logged_events
QUALIFY place <= 20
