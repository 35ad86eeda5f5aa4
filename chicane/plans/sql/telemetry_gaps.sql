SELECT session_key, driver_number, lag(date) OVER (PARTITION BY session_key, driver_number ORDER BY date) AS gap_start,
       date AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM car_data QUALIFY gap_seconds > 30
