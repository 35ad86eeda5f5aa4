-- uses: telemetry_request_plan, settled_answers, typed_records
SELECT * FROM typed_records SEMI JOIN drivers USING (session_key, driver_number)
WHERE record_key IS NOT NULL AND response_id IN (
    SELECT response_id FROM settled_answers
    SEMI JOIN telemetry_request_plan USING (endpoint, session_key, driver_number, date_from)
    WHERE parameters = 'session,driver,date')
QUALIFY row_number() OVER (PARTITION BY endpoint, record_key ORDER BY response_id, record_index) = 1
