-- uses: training_set
SELECT circuit_key, current_tire, laps_on_current_tire, count(*) AS lap_count,
       count(DISTINCT session_key) AS session_count, avg(current_lap_time) AS mean_lap_time,
       avg(next_lap_time - current_lap_time) AS mean_loss, median(next_lap_time - current_lap_time) AS median_loss
FROM training_set WHERE session_type = 'Race' GROUP BY ALL
