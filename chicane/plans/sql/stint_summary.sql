-- uses: dated_laps
WITH pace AS (
    SELECT session_key, driver_number, stint_number, count(*) AS laps, min(lap_duration) AS best_lap_time,
           avg(lap_duration) AS mean_lap_time
    FROM dated_laps GROUP BY ALL
), starts AS (
    SELECT session_key, driver_number, lap_number AS lap_start, date AS start_time FROM dated_laps
)
SELECT DISTINCT session_key, driver_number, stint_number, compound,
       coalesce(list_position(['SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'TEST_UNKNOWN', 'UNKNOWN'], compound),
                -1)::int AS compound_code,
       start_time, coalesce(pace.laps, 0) AS lap_count, best_lap_time, mean_lap_time
FROM stints
LEFT JOIN pace USING (session_key, driver_number, stint_number)
LEFT JOIN starts USING (session_key, driver_number, lap_start)
