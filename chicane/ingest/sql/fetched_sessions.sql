-- uses: recent_meetings, settled_answers, typed_records
SELECT * FROM typed_records
WHERE record_key IS NOT NULL AND response_id IN (
    SELECT response_id FROM settled_answers
    WHERE endpoint = 'sessions' AND parameters = 'meeting'
      AND meeting_key IN (SELECT meeting_key FROM recent_meetings EXCEPT SELECT meeting_key FROM sessions))
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY response_id, record_index) = 1
