-- uses: spanned_laps, judged_records
WITH points AS (
    SELECT circuit_key, session_key, driver_number, lap_number, lap_duration, date,
           whole['x']::double AS x, whole['y']::double AS y, whole['z']::double AS z
    FROM judged_records JOIN spanned_laps l USING (session_key, driver_number) JOIN sessions USING (session_key)
    WHERE endpoint = 'location' AND verdict = 'accepted' AND whole['x'] IS NOT NULL AND whole['y'] IS NOT NULL
      AND circuit_key IS NOT NULL AND lap_duration IS NOT NULL AND date >= l.date_start AND date < next_date_start
    QUALIFY rank() OVER (PARTITION BY circuit_key ORDER BY lap_duration, session_key, driver_number, lap_number) = 1
)
SELECT circuit_key, row_number() OVER (PARTITION BY circuit_key ORDER BY date)::int AS point_order,
       x, y, z, session_key, driver_number, lap_number
FROM points
