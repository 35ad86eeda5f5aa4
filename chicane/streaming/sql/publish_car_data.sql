WITH sliced AS (
    SELECT *, (epoch_us(date) + 29999999) // 30000000 AS slice FROM car_data
    UNION SELECT *, epoch_us(date) // 30000000 + 1 FROM car_data
)
SELECT 'car_data_topic' AS topic, to_timestamp(slice * 30) AS slice_end, session_key, driver_number, date,
       json_object('driver_number', driver_number, 'session_key', session_key, 'rpm', rpm, 'speed', speed,
                   'n_gear', n_gear, 'throttle', throttle, 'brake', brake, 'drs', drs,
                   'date', strftime(make_timestamp(epoch_us(date)), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                   'meeting_key', meeting_key)::text AS payload
FROM sliced
