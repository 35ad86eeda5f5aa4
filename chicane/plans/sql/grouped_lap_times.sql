SELECT circuit_key, year, session_type, list(lap_duration) AS lap_times
FROM (SELECT DISTINCT * FROM laps) JOIN sessions USING (session_key)
WHERE lap_duration IS NOT NULL GROUP BY ALL
