-- uses: typed_sessions
SELECT DISTINCT session_key, driver_number, s.meeting_key, date_start, date_end
FROM drivers JOIN typed_sessions s USING (session_key) WHERE session_name = 'Race'
