-- uses: typed_laps
WITH updates AS (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver_number ORDER BY date) AS n
    FROM (SELECT DISTINCT * FROM positions)
)
SELECT l.session_key, l.driver_number, lap_number, o.position AS ordinal_position,
       u.position AS position_at_start, u.date AS update_time
FROM typed_laps l
LEFT JOIN updates o ON o.session_key = l.session_key AND o.driver_number = l.driver_number AND o.n = lap_number
LEFT JOIN updates u ON u.session_key = l.session_key AND u.driver_number = l.driver_number AND u.date <= date_start
QUALIFY row_number() OVER (PARTITION BY l.session_key, l.driver_number, lap_number ORDER BY u.date DESC) = 1
