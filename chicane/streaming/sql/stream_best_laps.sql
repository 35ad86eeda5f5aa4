SELECT session_key, driver_number, first(lap_number ORDER BY lap_duration NULLS LAST, lap_number) AS lap_number,
       min(lap_duration) AS lap_duration, count(DISTINCT lap_number) AS laps_seen, max(lap_number) AS last_lap_number
FROM laps GROUP BY session_key, driver_number
