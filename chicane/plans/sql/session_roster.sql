SELECT DISTINCT year, s.meeting_key, session_key, location, session_name, driver_number, broadcast_name
FROM sessions s JOIN drivers USING (session_key)
