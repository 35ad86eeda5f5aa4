WITH given(checked_table, session_key, meeting_key, row_key, content) AS (
    SELECT 'drivers', session_key, meeting_key, concat_ws('/', driver_number),
        to_json(t)::text FROM drivers t
    UNION ALL SELECT 'laps', session_key, meeting_key, concat_ws('/', driver_number, lap_number),
        to_json(t)::text FROM laps t
    UNION ALL SELECT 'stints', session_key, meeting_key, concat_ws('/', driver_number, stint_number),
        to_json(t)::text FROM stints t
    UNION ALL SELECT 'pit', session_key, meeting_key, concat_ws('/', driver_number, date),
        to_json(t)::text FROM pit t
    UNION ALL SELECT 'positions', session_key, meeting_key, concat_ws('/', driver_number, date),
        to_json(t)::text FROM positions t
    UNION ALL SELECT 'intervals', session_key, meeting_key, concat_ws('/', driver_number, date),
        to_json(t)::text FROM intervals t
    UNION ALL SELECT 'car_data', session_key, meeting_key, concat_ws('/', driver_number, date),
        to_json(t)::text FROM car_data t
    UNION ALL SELECT 'ingestion_logs', session_key, meeting_key, concat_ws('/', meeting_key, table_name),
        to_json(t)::text FROM ingestion_logs t
), per_key AS (
    SELECT checked_table, session_key, row_key, count(*) AS n, count(DISTINCT content) AS variants,
           count(*) - count(meeting_key) AS without_meeting
    FROM given GROUP BY ALL
)
SELECT checked_table, session_key, sum(n)::bigint AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
       sum(without_meeting)::bigint AS rows_without_meeting
FROM per_key GROUP BY ALL
