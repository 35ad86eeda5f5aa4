-- uses: best_lap_speed
WITH seconds AS (
    SELECT session_key, driver_number, floor(car_date)::bigint AS lap_second, avg(speed) AS mean_speed
    FROM best_lap_speed WHERE speed IS NOT NULL GROUP BY ALL
), fastest AS (
    SELECT session_key, first(driver_number ORDER BY lap_duration NULLS LAST, driver_number) AS reference_driver
    FROM best_lap_speed WHERE speed IS NOT NULL GROUP BY ALL
)
SELECT s.*, reference_driver, r.mean_speed AS reference_speed, s.mean_speed - r.mean_speed AS speed_delta
FROM seconds s JOIN fastest USING (session_key)
LEFT JOIN seconds r
       ON r.session_key = s.session_key AND r.driver_number = reference_driver AND r.lap_second = s.lap_second
