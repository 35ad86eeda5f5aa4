-- uses: typed_laps
SELECT *, lead(date_start) OVER (PARTITION BY session_key, driver_number
                                 ORDER BY date_start NULLS LAST, lap_number) AS next_date_start
FROM typed_laps
