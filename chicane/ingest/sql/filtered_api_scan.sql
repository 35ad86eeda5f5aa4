-- uses: typed_records
SELECT response_id, record_index, session_key, driver_number, meeting_key, date, whole['lap_number'] AS lap_number,
       text['category'] AS category, text['flag'] AS flag, text['scope'] AS scope, text['message'] AS message
FROM typed_records
WHERE endpoint = 'race_control' AND text['flag'] = 'BLACK AND WHITE'
  AND date >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2023-09-01 00:00:00+00'
