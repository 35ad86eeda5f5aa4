WITH objects AS (
    SELECT *, topic IN ('position_topic', 'car_data_topic') AS known,
           if(known AND json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::json AS document
    FROM topic_messages
), fields AS (
    SELECT *, json_extract_string(document, '/date') AS date,
           [if(json_type(document, '/' || name) IN ('BIGINT', 'UBIGINT'),
               try_cast(json_extract_string(document, '/' || name) AS bigint), NULL)
            FOR name IN ['session_key', 'driver_number', 'meeting_key', 'position',
                         'rpm', 'speed', 'n_gear', 'throttle', 'brake', 'drs']] AS numbers,
           if(topic = 'car_data_topic', numbers[5:], NULL) AS channels
    FROM objects
)
SELECT message_id, topic, received_at,
       numbers[1] AS session_key, numbers[2] AS driver_number, numbers[3] AS meeting_key,
       CASE WHEN date SIMILAR TO
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            THEN try_cast(date || if(regexp_matches(date, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS timestamptz)
       END AS event_time,
       date_trunc('second', event_time) AS event_second,
       try_cast(if(topic = 'position_topic', numbers[4], NULL) AS int) AS position,
       try_cast(channels[1] AS int) AS rpm, try_cast(channels[2] AS int) AS speed,
       try_cast(channels[3] AS int) AS n_gear, try_cast(channels[4] AS int) AS throttle,
       try_cast(channels[5] AS int) AS brake, try_cast(channels[6] AS int) AS drs,
       CASE WHEN NOT known THEN 'other_topic' WHEN document IS NULL THEN 'malformed'
            WHEN session_key IS NULL OR driver_number IS NULL OR meeting_key IS NULL OR event_time IS NULL THEN 'no_key'
            WHEN epoch_us(received_at) - epoch_us(event_time) > 60000000 THEN 'late' ELSE 'ok' END AS verdict
FROM fields
