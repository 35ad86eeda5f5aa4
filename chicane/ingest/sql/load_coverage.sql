-- uses: stored_keys
WITH units AS (
    SELECT meeting_key, session_key, unnest(['drivers', 'laps', 'pit', 'position', 'stints']) AS table_name
    FROM sessions
), counts AS (
    SELECT endpoint AS table_name, split_part(record_key, '/', 1)::bigint AS session_key, count(*) AS n
    FROM stored_keys GROUP BY ALL
), logs AS (
    SELECT meeting_key, session_key, table_name, max(last_ingested) AS last_ingested, count(*) AS entries
    FROM ingestion_logs GROUP BY ALL
)
SELECT meeting_key, session_key, table_name, coalesce(n, 0) AS stored_rows, last_ingested,
       CASE WHEN entries > 0 AND n > 0 THEN 'loaded' WHEN entries > 0 THEN 'logged_empty'
            WHEN n > 0 THEN 'unlogged' ELSE 'pending' END AS state
FROM units LEFT JOIN counts USING (session_key, table_name) LEFT JOIN logs USING (meeting_key, session_key, table_name)
