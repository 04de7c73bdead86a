-- The log entry of every accepted request.
-- uses: examined_requests
SELECT request_id, received_at, event_type, message, 'logged' AS status,
       '[' || strftime(make_timestamp(epoch_us(received_at)), '%H:%M:%S') || '] '
           || upper(event_type) || ' EVENT: ' || message AS log_line
FROM examined_requests
WHERE reason IS NULL
