-- uses: recent_meetings, fetched_sessions, settled_answers
WITH listed AS (
    SELECT meeting_key, session_key FROM sessions SEMI JOIN recent_meetings USING (meeting_key)
    UNION SELECT meeting_key, session_key FROM fetched_sessions
), units AS (
    SELECT *, unnest(['drivers', 'laps', 'pit', 'position', 'race_control', 'stints']) AS table_name FROM listed
)
SELECT *, 'skipped' AS outcome, NULL::bigint AS response_id, 0::bigint AS fetched
FROM units SEMI JOIN ingestion_logs USING (meeting_key, session_key, table_name)
UNION ALL
SELECT u.*, coalesce(outcome, 'missing'), response_id, coalesce(records, 0)
FROM (SELECT * FROM units ANTI JOIN ingestion_logs USING (meeting_key, session_key, table_name)) u
LEFT JOIN settled_answers a ON a.endpoint = u.table_name AND a.session_key = u.session_key AND parameters = 'session'
