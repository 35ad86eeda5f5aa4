-- uses: load_units, load_fates, stored_keys, recent_meetings, fetched_sessions
WITH added AS (
    SELECT endpoint FROM load_fates WHERE fate = 'inserted'
    UNION ALL SELECT 'meetings' FROM recent_meetings ANTI JOIN meetings USING (meeting_key)
    UNION ALL SELECT 'sessions' FROM fetched_sessions ANTI JOIN sessions USING (session_key)
), logged AS (
    SELECT meeting_key, session_key, table_name AS endpoint FROM ingestion_logs
    UNION SELECT meeting_key, session_key, table_name FROM load_units WHERE outcome = 'loaded'
)
SELECT table_name,
       (SELECT count(*) FROM stored_keys WHERE endpoint = table_name) AS rows_before,
       (SELECT count(*) FROM stored_keys WHERE endpoint = table_name)
           + (SELECT count(*) FROM added WHERE endpoint = table_name) AS rows_after,
       (SELECT count(*) FROM logged WHERE endpoint = table_name) AS units_logged
FROM (SELECT unnest(['meetings', 'sessions', 'drivers', 'laps', 'pit', 'position', 'race_control', 'stints'])
             AS table_name)
