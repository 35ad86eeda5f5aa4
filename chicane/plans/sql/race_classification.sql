WITH updates AS (
    SELECT *, lag(position) OVER (PARTITION BY session_key, driver_number ORDER BY date) AS previous
    FROM (SELECT DISTINCT * FROM positions)
    WHERE position IS NOT NULL AND session_key IN (SELECT session_key FROM sessions WHERE session_type = 'Race')
), results AS (
    SELECT session_key, driver_number, arg_min(position, date) AS start_position,
           arg_max(position, date) AS finish_position, start_position - finish_position AS places_gained,
           count(*) FILTER (position <> previous) AS position_changes
    FROM updates GROUP BY session_key, driver_number
)
SELECT *,
       (SELECT count(DISTINCT lap_number) FROM laps
        WHERE session_key = r.session_key AND driver_number = r.driver_number) AS lap_count,
       (SELECT count(DISTINCT date) FROM pit
        WHERE session_key = r.session_key AND driver_number = r.driver_number AND pit_duration IS NOT NULL) AS stops
FROM results r
