-- uses: decoded_events
SELECT DISTINCT session_key, driver_number, meeting_key, event_time AS position_time, position
FROM decoded_events
ANTI JOIN (SELECT * FROM decoded_events WHERE verdict = 'ok' AND topic = 'car_data_topic')
     USING (session_key, driver_number, meeting_key, event_second)
WHERE verdict = 'ok' AND topic = 'position_topic'
