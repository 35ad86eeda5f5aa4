-- uses: recent_meetings, typed_sessions, settled_answers, typed_records
WITH wanted AS (
    SELECT meeting_key FROM meetings UNION SELECT meeting_key FROM recent_meetings
)
SELECT session_key, meeting_key, session_name, session_type, circuit_key, date_start, date_end, 'store' AS origin
FROM typed_sessions SEMI JOIN wanted USING (meeting_key)
UNION ALL
SELECT session_key, meeting_key, text['session_name'], text['session_type'], id['circuit_key'],
       instant['date_start'], instant['date_end'], 'api'
FROM typed_records ANTI JOIN sessions USING (session_key)
WHERE record_key IS NOT NULL AND response_id IN (
    SELECT response_id FROM settled_answers SEMI JOIN wanted USING (meeting_key) ANTI JOIN sessions USING (meeting_key)
    WHERE endpoint = 'sessions' AND parameters = 'meeting')
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY response_id, record_index) = 1
