-- uses: repair_attempts as api_responses, race_entrants, settled_answers, typed_records
WITH units AS (
    SELECT * FROM race_entrants SEMI JOIN car_data USING (session_key, driver_number, meeting_key)
), marks AS (
    SELECT session_key, driver_number, epoch_us(date) AS micros FROM car_data
    UNION SELECT session_key, driver_number, epoch_us(unnest([date_start, date_end])) FROM units
), holes AS (
    SELECT session_key, driver_number, micros AS opens,
           lead(micros) OVER (PARTITION BY session_key, driver_number ORDER BY micros) AS closes
    FROM marks QUALIFY closes - opens > 30000000
), chunks AS (
    SELECT *, unnest(generate_series(epoch_us(date_start), epoch_us(date_end), 600000000)) AS micros FROM units
), requests AS (
    SELECT session_key, driver_number, make_timestamp(micros) AT TIME ZONE 'UTC' AS date_from
    FROM chunks JOIN holes USING (session_key, driver_number) WHERE micros < closes AND opens < micros + 600000000
), accepted AS (
    SELECT * FROM typed_records
    WHERE record_key IS NOT NULL AND response_id IN (
        SELECT response_id FROM settled_answers SEMI JOIN requests USING (session_key, driver_number, date_from)
        WHERE endpoint = 'car_data')
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY response_id, record_index) = 1
)
SELECT session_key, driver_number, meeting_key, date, whole['rpm'] AS rpm, whole['speed'] AS speed,
       whole['n_gear'] AS n_gear, whole['throttle'] AS throttle, whole['brake'] AS brake, whole['drs'] AS drs
FROM accepted SEMI JOIN drivers USING (session_key, driver_number)
ANTI JOIN car_data USING (session_key, driver_number, date)
