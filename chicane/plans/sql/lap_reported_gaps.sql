-- uses: lap_features
SELECT f.session_key, f.driver_number, lap_number, time_difference_with_leader AS computed_gap, i.date AS reported_at,
       if(regexp_full_match(gap_to_leader, '[+-]?\d+(\.\d+)?'), try_cast(gap_to_leader AS double), NULL)
           AS reported_gap,
       try_cast(regexp_extract(gap_to_leader, '^\+(\d{1,4}) LAPS?$', 1) AS int) AS laps_down
FROM lap_features f
LEFT JOIN intervals i ON i.session_key::text = f.session_key AND i.driver_number = f.driver_number AND i.date <= f.date
WHERE session_type = 'Race' AND f.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY f.session_key, f.driver_number, lap_number ORDER BY i.date DESC) = 1
