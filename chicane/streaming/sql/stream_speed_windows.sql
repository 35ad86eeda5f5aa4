-- uses: decoded_events
SELECT session_key, driver_number, to_timestamp(floor(epoch_us(event_time) / 30e6) * 30) AS window_start,
       count(*) AS samples, min(speed) AS min_speed, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT DISTINCT session_key, driver_number, event_time, speed FROM decoded_events WHERE verdict = 'ok')
WHERE speed IS NOT NULL GROUP BY ALL
