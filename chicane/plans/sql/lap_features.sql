-- uses: dated_laps
WITH stops AS (
    SELECT session_key, driver_number, lap_number, count(pit_duration) AS stops,
           first(pit_duration ORDER BY date) AS box_stop_time
    FROM (SELECT DISTINCT * FROM pit) GROUP BY ALL
), grid AS (
    SELECT session_key, driver_number, first(position ORDER BY date) AS first_position FROM positions GROUP BY ALL
), stint_starts AS (
    SELECT session_key, driver_number, lap_number AS lap_start, date AS stint_date FROM dated_laps
), covered AS (
    SELECT * FROM dated_laps
    JOIN (SELECT DISTINCT * EXCLUDE (meeting_key) FROM stints) USING (session_key, driver_number, stint_number)
    LEFT JOIN stint_starts USING (session_key, driver_number, lap_start)
    LEFT JOIN stops USING (session_key, driver_number, lap_number)
    LEFT JOIN grid USING (session_key, driver_number)
)
SELECT date, circuit_key::text AS circuit_key, session_key::text AS session_key, driver_number, lap_number,
       lap_duration AS current_lap_time,
       lap_number::double / nullif(max(lap_number) OVER (PARTITION BY session_key, driver_number), 0) * 100
           AS race_percentage_completed,
       compound AS current_tire, lap_number - lap_start + 1 AS laps_on_current_tire,
       coalesce(stops, 0)::double AS box_stops,
       lag(lap_duration) OVER by_lap AS previous_lap_time,
       lap_duration - lag(lap_duration) OVER by_lap AS lap_time_delta,
       sum(lap_duration) OVER by_lap AS accumulated_time,
       CASE WHEN session_type = 'Race' THEN if(lap_number = 1, first_position, row_number() OVER by_start) END::int
           AS position_in_race,
       CASE WHEN session_type = 'Race' THEN (epoch_us(date) - epoch_us(min(date) OVER by_start)) / 1e6 END
           AS time_difference_with_leader,
       duration_sector_1 AS sector_1_time, duration_sector_2 AS sector_2_time, duration_sector_3 AS sector_3_time,
       box_stop_time, (epoch_us(date) - epoch_us(stint_date)) / 1e6 AS time_since_last_box_stop, session_type
FROM covered
WINDOW by_lap AS (PARTITION BY session_key, driver_number ORDER BY lap_number),
       by_start AS (PARTITION BY session_key, lap_number ORDER BY date NULLS LAST, driver_number)
