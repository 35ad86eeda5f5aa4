-- uses: best_laps, merge_fetched_laps
WITH rebuilt AS (
    SELECT driver_number, session_key, meeting_key, lap_number, date_start,
           lead(date_start) OVER (car ORDER BY date_start NULLS LAST, lap_number) AS next_date_start, lap_duration
    FROM merge_fetched_laps
    WINDOW car AS (PARTITION BY session_key, driver_number)
    QUALIFY row_number() OVER (car ORDER BY lap_duration NULLS LAST, lap_number) = 1
), changed AS (
    SELECT * FROM rebuilt EXCEPT SELECT * FROM best_laps
)
SELECT *, 'kept' AS action FROM rebuilt ANTI JOIN changed USING (session_key, driver_number)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN best_laps USING (session_key, driver_number)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN best_laps USING (session_key, driver_number)
