-- uses: usable_laps
WITH labelled AS (
    SELECT *, lead(current_lap_time) OVER by_lap AS next_lap_time FROM usable_laps
    WHERE current_lap_time <= 1.15::double * min_lap_time AND is_complete
      AND current_tire IS DISTINCT FROM 'TEST_UNKNOWN'
    WINDOW by_lap AS (PARTITION BY session_key, driver_number ORDER BY lap_number)
    QUALIFY lead(laps_on_current_tire) OVER by_lap = laps_on_current_tire + 1
), marked AS (
    SELECT *, session_key IN (SELECT session_key FROM labelled WHERE session_type = 'Race'
                              ORDER BY date DESC, session_key DESC LIMIT 1) AS held_out
    FROM labelled
)
SELECT *, CASE WHEN held_out THEN 'test'
               WHEN row_number() OVER (PARTITION BY held_out ORDER BY session_key, driver_number, lap_number)
                    <= count(*) OVER (PARTITION BY held_out) * 4 // 5 THEN 'train'
               ELSE 'validation' END AS split
FROM marked
