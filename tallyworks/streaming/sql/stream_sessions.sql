-- uses: session_summary
SELECT user_id, started_at, ended_at, event_count FROM session_summary
