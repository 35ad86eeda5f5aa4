-- uses: usable_laps
SELECT * EXCLUDE (season, min_lap_time, is_complete), lead(current_lap_time) OVER by_lap AS next_lap_time
FROM usable_laps
WHERE current_lap_time <= 1.20::double * min_lap_time AND is_complete AND current_tire <> 'TEST_UNKNOWN'
WINDOW by_lap AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
QUALIFY lead(laps_on_current_tire) OVER by_lap = laps_on_current_tire + 1
