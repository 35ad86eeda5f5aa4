-- uses: lap_features, usable_laps, training_set
WITH survivors AS (
    SELECT session_key, count(*) AS all_laps, count(u.date) AS usable, count(*) FILTER (fast) AS fast_enough,
           count(*) FILTER (fast AND is_complete) AS whole,
           count(*) FILTER (fast AND is_complete AND u.current_tire <> 'TEST_UNKNOWN') AS clean,
           count(next_lap_time) AS kept
    FROM lap_features
    LEFT JOIN (SELECT *, current_lap_time <= 1.20::double * min_lap_time AS fast FROM usable_laps) u
         USING (session_key, driver_number, lap_number)
    LEFT JOIN training_set USING (session_key, driver_number, lap_number)
    GROUP BY session_key
)
SELECT session_key, all_laps AS feature_rows, all_laps - usable AS unusable, usable - fast_enough AS too_slow,
       fast_enough - whole AS incomplete, whole - clean AS excluded_tire, clean - kept AS unlabelled, kept
FROM survivors
