-- uses: race_entrants
WITH owed AS (
    SELECT 'location' AS endpoint, * FROM race_entrants
    UNION ALL SELECT 'car_data', * FROM race_entrants ANTI JOIN car_data USING (session_key, driver_number, meeting_key)
), chunks AS (
    SELECT *, unnest(generate_series(epoch_us(date_start), epoch_us(date_end), 600000000)) AS micros FROM owed
)
SELECT endpoint, session_key, driver_number, meeting_key,
       make_timestamp(micros) AT TIME ZONE 'UTC' AS date_from,
       make_timestamp(micros + 600000000) AT TIME ZONE 'UTC' AS date_to,
       endpoint || '?session_key=' || session_key || '&driver_number=' || driver_number
           || '&date>=' || strftime(make_timestamp(micros), '%Y-%m-%dT%H%%3A%M%%3A%S%%2B00%%3A00')
           || '&date<' || strftime(make_timestamp(micros + 600000000), '%Y-%m-%dT%H%%3A%M%%3A%S%%2B00%%3A00') AS url
FROM chunks
