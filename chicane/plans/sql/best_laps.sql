-- uses: spanned_laps
SELECT driver_number, session_key, meeting_key, lap_number, date_start, next_date_start, lap_duration
FROM spanned_laps
QUALIFY row_number() OVER (PARTITION BY session_key, driver_number ORDER BY lap_duration NULLS LAST, lap_number) = 1
