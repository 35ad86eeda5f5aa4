SELECT DISTINCT 'position_topic' AS topic, to_timestamp((epoch_us(date) + 29999999) // 30000000 * 30) AS slice_end,
       session_key, driver_number, date,
       json_object('driver_number', driver_number, 'session_key', session_key, 'meeting_key', meeting_key,
                   'date', strftime(make_timestamp(epoch_us(date)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                   'position', position)::text AS payload
FROM positions
