-- uses: best_laps
SELECT DISTINCT driver_number, session_key, b.meeting_key, lap_number, date_start AS lap_date_start, next_date_start,
       lap_duration, (epoch_us(date) - epoch_us(date_start)) / 1e6 AS car_date, speed
FROM best_laps b JOIN car_data USING (session_key, driver_number)
WHERE date >= date_start AND date < next_date_start
