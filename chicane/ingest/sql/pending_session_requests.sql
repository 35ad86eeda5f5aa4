SELECT *, table_name || '?session_key=' || session_key AS url
FROM (SELECT meeting_key, session_key,
             unnest(['drivers', 'laps', 'pit', 'position', 'race_control', 'stints']) AS table_name FROM sessions)
ANTI JOIN ingestion_logs USING (meeting_key, session_key, table_name)
