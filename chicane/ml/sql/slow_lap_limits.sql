-- uses: usable_laps
SELECT circuit_key, season, driver_number, min_lap_time, count(*) AS timed_laps,
       count(*) FILTER (current_lap_time <= 1.20::double * min_lap_time) AS kept_at_120,
       count(*) FILTER (current_lap_time <= 1.15::double * min_lap_time) AS kept_at_115
FROM usable_laps GROUP BY circuit_key, season, driver_number, min_lap_time
