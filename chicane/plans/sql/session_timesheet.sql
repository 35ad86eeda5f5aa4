-- uses: session_roster
WITH timed AS (
    SELECT session_key, driver_number, year, location, session_name, broadcast_name,
           count(DISTINCT lap_number) AS lap_count, min(lap_duration) AS best_lap_time
    FROM session_roster LEFT JOIN laps USING (session_key, driver_number) GROUP BY ALL
)
SELECT *, if(best_lap_time IS NULL, NULL,
             rank() OVER (PARTITION BY session_key ORDER BY best_lap_time NULLS LAST))::int AS place,
       best_lap_time - min(best_lap_time) OVER (PARTITION BY session_key) AS gap_to_fastest
FROM timed
