-- uses: typed_meetings, typed_sessions, typed_laps
WITH given AS (
    SELECT 'meetings' AS table_name, count(*) AS rows_read FROM meetings
    UNION ALL SELECT 'sessions', count(*) FROM sessions
    UNION ALL SELECT 'drivers', count(*) FROM drivers
    UNION ALL SELECT 'laps', count(*) FROM laps
    UNION ALL SELECT 'stints', count(*) FROM stints
    UNION ALL SELECT 'pit', count(*) FROM pit
    UNION ALL SELECT 'positions', count(*) FROM positions
    UNION ALL SELECT 'intervals', count(*) FROM intervals
    UNION ALL SELECT 'car_data', count(*) FROM car_data
), kept AS (
    SELECT 'meetings' AS source, date_start AS instant FROM typed_meetings
    UNION ALL SELECT 'sessions', date_start FROM typed_sessions
    UNION ALL SELECT 'drivers', NULL FROM (SELECT DISTINCT * FROM drivers)
    UNION ALL SELECT 'laps', date_start FROM typed_laps
    UNION ALL SELECT 'stints', NULL FROM (SELECT DISTINCT * FROM stints)
    UNION ALL SELECT 'pit', date FROM (SELECT DISTINCT * FROM pit)
    UNION ALL SELECT 'positions', date FROM (SELECT DISTINCT * FROM positions)
    UNION ALL SELECT 'intervals', date FROM (SELECT DISTINCT * FROM intervals)
    UNION ALL SELECT 'car_data', date FROM (SELECT DISTINCT * FROM car_data)
)
SELECT table_name, rows_read, count(source) AS rows_stored, min(instant) AS first_time, max(instant) AS last_time,
       if(table_name IN ('drivers', 'stints'), NULL, count(source) - count(instant)) AS untimed
FROM given LEFT JOIN kept ON source = table_name
GROUP BY table_name, rows_read
