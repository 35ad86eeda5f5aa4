-- uses: neural_laps
SELECT session_key, driver_number, lap_number, current_tire, current_lap_time, next_lap_time, split FROM neural_laps
