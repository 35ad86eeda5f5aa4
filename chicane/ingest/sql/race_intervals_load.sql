-- uses: race_entrants, settled_answers, typed_records
WITH owed AS (
    SELECT * FROM race_entrants ANTI JOIN intervals USING (session_key, driver_number, meeting_key)
)
SELECT session_key, driver_number, meeting_key, date,
       text['gap_to_leader'] AS gap_to_leader, text['interval'] AS gap_ahead
FROM typed_records
SEMI JOIN drivers USING (session_key, driver_number)
ANTI JOIN intervals USING (session_key, driver_number, date)
WHERE record_key IS NOT NULL AND response_id IN (
    SELECT response_id FROM settled_answers SEMI JOIN owed USING (session_key, driver_number)
    WHERE endpoint = 'intervals' AND parameters = 'session,driver')
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY response_id, record_index) = 1
