-- uses: chunk_records
SELECT session_key, driver_number, meeting_key, date, whole['x'] AS x, whole['y'] AS y, whole['z'] AS z
FROM chunk_records WHERE endpoint = 'location'
