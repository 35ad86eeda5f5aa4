-- uses: spanned_laps
WITH assigned AS (
    SELECT c.*, lap_number,
           lag(n_gear) OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY date) AS previous_gear
    FROM (SELECT DISTINCT * FROM car_data) c JOIN spanned_laps USING (session_key, driver_number)
    WHERE date >= date_start AND date < next_date_start
)
SELECT session_key, driver_number, lap_number, count(*) AS samples, avg(speed) AS mean_speed, max(speed) AS max_speed,
       max(rpm) AS max_rpm, count(*) FILTER (throttle = 100) AS full_throttle_samples,
       count(*) FILTER (brake = 100) AS braking_samples, count(*) FILTER (n_gear <> previous_gear) AS gear_changes
FROM assigned GROUP BY ALL
