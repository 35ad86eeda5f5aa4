SELECT 'position' AS feed, session_key, driver_number, meeting_key, date, position, NULL::int AS speed FROM positions
UNION SELECT 'car_data', session_key, driver_number, meeting_key, date, NULL, speed FROM car_data
