-- uses: loaded_records, record_fields
WITH lookups AS (
    SELECT response_id, record_index,
           map(list(field_name), list(id)) AS id, map(list(field_name), list(whole)) AS whole,
           map(list(field_name), list(number)) AS number, map(list(field_name), list(instant)) AS instant,
           map(list(field_name), list(text)) AS text
    FROM record_fields GROUP BY ALL
)
SELECT response_id, record_index, endpoint, id, whole, number, instant, text,
       if(endpoint = 'meetings', NULL, id['session_key']) AS session_key,
       if(endpoint IN ('meetings', 'sessions', 'weather'), NULL, id['driver_number']) AS driver_number,
       id['meeting_key'] AS meeting_key, instant['date'] AS date,
       CASE endpoint
            WHEN 'meetings' THEN meeting_key::text
            WHEN 'sessions' THEN if(meeting_key IS NULL, NULL, session_key::text)
            WHEN 'weather' THEN session_key || '/' || epoch_us(date)
            WHEN 'drivers' THEN session_key || '/' || driver_number
            WHEN 'laps' THEN session_key || '/' || driver_number || '/' || whole['lap_number']
            WHEN 'stints' THEN session_key || '/' || driver_number || '/' || whole['stint_number']
            ELSE session_key || '/' || driver_number || '/' || epoch_us(date) END AS record_key
FROM loaded_records LEFT JOIN lookups USING (response_id, record_index)
WHERE endpoint IN ('meetings', 'sessions', 'drivers', 'laps', 'pit', 'stints', 'position', 'intervals', 'car_data',
                   'location', 'race_control', 'team_radio', 'weather')
