-- Every request with its message, or the reason to reject it.
SELECT * EXCLUDE document, document ->> '$.message' AS message,
       replace(path, '/event/', '') AS event_type,
       CASE WHEN path NOT IN ('/event/order', '/event/navigation') THEN 'unknown_path'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(document, '$.message') IS DISTINCT FROM 'VARCHAR' THEN 'bad_message'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM event_requests)
