-- uses: typed_laps, judged_records
SELECT l.session_key, l.driver_number, lap_number, date_start AS lap_start_time, date AS weather_time,
       number['air_temperature'] AS air_temperature, number['track_temperature'] AS track_temperature,
       number['humidity'] AS humidity, number['wind_speed'] AS wind_speed, whole['rainfall'] AS rainfall
FROM typed_laps l
LEFT JOIN (SELECT * FROM judged_records WHERE endpoint = 'weather' AND verdict = 'accepted') w
       ON w.session_key = l.session_key AND date <= date_start
WHERE date_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.session_key, l.driver_number, lap_number ORDER BY date DESC) = 1
