WITH children AS (
    SELECT 'sessions' AS child_table, meeting_key, session_key, NULL::bigint AS driver_number FROM sessions
    UNION ALL SELECT 'drivers', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM drivers)
    UNION ALL SELECT 'laps', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM laps)
    UNION ALL SELECT 'stints', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM stints)
    UNION ALL SELECT 'pit', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM pit)
    UNION ALL SELECT 'positions', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM positions)
    UNION ALL SELECT 'intervals', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM intervals)
    UNION ALL SELECT 'car_data', meeting_key, session_key, driver_number FROM (SELECT DISTINCT * FROM car_data)
)
SELECT child_table, 'meetings' AS parent_table, meeting_key, NULL::bigint AS session_key, NULL::bigint AS driver_number,
       count(*) AS orphans
FROM children ANTI JOIN meetings USING (meeting_key) WHERE meeting_key IS NOT NULL GROUP BY child_table, meeting_key
UNION ALL
SELECT child_table, 'sessions', NULL, session_key, NULL, count(*)
FROM children ANTI JOIN sessions USING (session_key) WHERE child_table = 'drivers' GROUP BY child_table, session_key
UNION ALL
SELECT child_table, 'drivers', NULL, session_key, driver_number, count(*)
FROM children ANTI JOIN drivers USING (session_key, driver_number) WHERE child_table <> 'sessions'
GROUP BY child_table, session_key, driver_number
