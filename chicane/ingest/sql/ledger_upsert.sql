-- uses: settled_answers
WITH entries AS (
    SELECT meeting_key, session_key, table_name, last_ingested, false AS fresh FROM ingestion_logs
    UNION ALL
    SELECT s.meeting_key, session_key, endpoint, fetched_at, true
    FROM settled_answers JOIN sessions s USING (session_key)
    WHERE outcome = 'loaded' AND parameters = 'session'
      AND endpoint IN ('drivers', 'laps', 'pit', 'position', 'race_control', 'stints')
)
SELECT meeting_key, session_key, table_name, max(last_ingested) AS last_ingested,
       CASE WHEN bool_and(fresh) THEN 'inserted' WHEN bool_or(fresh) THEN 'updated' ELSE 'kept' END AS action
FROM entries GROUP BY meeting_key, session_key, table_name
