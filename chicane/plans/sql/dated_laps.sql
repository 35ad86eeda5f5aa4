-- uses: typed_laps, typed_sessions
SELECT l.*, if(lap_number = 1, s.date_start, l.date_start) AS date, circuit_key, session_type,
       (SELECT max(stint_number) FROM stints t
        WHERE t.session_key = l.session_key AND t.driver_number = l.driver_number
          AND lap_number BETWEEN lap_start AND lap_end) AS stint_number
FROM typed_laps l LEFT JOIN typed_sessions s USING (session_key)
