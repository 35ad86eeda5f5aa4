SELECT 'meetings' AS endpoint, meeting_key::text AS record_key FROM meetings
UNION SELECT 'sessions', session_key::text FROM sessions
UNION SELECT 'drivers', session_key || '/' || driver_number FROM drivers
UNION SELECT 'laps', session_key || '/' || driver_number || '/' || lap_number FROM laps
UNION SELECT 'stints', session_key || '/' || driver_number || '/' || stint_number FROM stints
UNION SELECT 'pit', session_key || '/' || driver_number || '/' || epoch_us(date) FROM pit
UNION SELECT 'position', session_key || '/' || driver_number || '/' || epoch_us(date) FROM positions
