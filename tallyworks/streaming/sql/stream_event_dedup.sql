-- uses: examined_requests
SELECT DISTINCT request_id, received_at, event_time, user_id, event_type, message
FROM examined_requests
WHERE reason IS NULL
