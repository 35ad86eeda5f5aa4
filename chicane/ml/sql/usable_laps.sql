-- uses: lap_features
SELECT *, year(make_timestamp(epoch_us(date)))::int AS season,
       min(current_lap_time) OVER (PARTITION BY circuit_key, season, driver_number) AS min_lap_time,
       previous_lap_time IS NOT NULL AND lap_time_delta IS NOT NULL AND accumulated_time IS NOT NULL AS is_complete
FROM lap_features WHERE circuit_key IS NOT NULL AND date IS NOT NULL AND current_lap_time IS NOT NULL
