-- uses: decoded_events
SELECT session_key, driver_number, meeting_key, date, rpm, speed, n_gear, throttle, brake, drs
FROM (SELECT *, event_time AS date FROM decoded_events) ANTI JOIN car_data USING (session_key, driver_number, date)
WHERE verdict IN ('ok', 'late') AND topic = 'car_data_topic'
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, date ORDER BY received_at, message_id) = 1
