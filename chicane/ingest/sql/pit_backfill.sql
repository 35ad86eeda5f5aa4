-- uses: settled_answers, typed_records
SELECT DISTINCT session_key, driver_number, meeting_key, date, pit_duration, lap_number, false AS is_new FROM pit
UNION ALL
SELECT session_key, driver_number, meeting_key, date, number['pit_duration'], whole['lap_number'], true
FROM typed_records
SEMI JOIN drivers USING (session_key, driver_number)
ANTI JOIN pit USING (session_key, driver_number, date)
WHERE record_key IS NOT NULL AND response_id IN (
    SELECT response_id FROM settled_answers SEMI JOIN sessions USING (session_key)
    WHERE endpoint = 'pit' AND parameters = 'session')
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY response_id, record_index) = 1
