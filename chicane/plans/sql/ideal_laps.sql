SELECT session_key, driver_number, min(duration_sector_1) AS best_sector_1, min(duration_sector_2) AS best_sector_2,
       min(duration_sector_3) AS best_sector_3, min(lap_duration) AS best_lap_time,
       round(best_sector_1 + best_sector_2 + best_sector_3, 3) AS ideal_lap_time,
       round(best_lap_time - (best_sector_1 + best_sector_2 + best_sector_3), 3) AS unused_time
FROM laps GROUP BY session_key, driver_number
