-- uses: examined_requests
SELECT request_id, received_at, path, body, reason FROM examined_requests WHERE reason IS NOT NULL
