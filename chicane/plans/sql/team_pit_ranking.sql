WITH teams AS (
    SELECT year, team_name, count(*) AS stops, min(pit_duration) AS fastest_stop,
           list(pit_duration ORDER BY pit_duration)[(count(*) + 1) // 2] AS median_stop
    FROM (SELECT DISTINCT * FROM pit) JOIN (SELECT DISTINCT * FROM drivers) USING (session_key, driver_number)
    JOIN sessions USING (session_key)
    WHERE pit_duration IS NOT NULL AND session_type = 'Race' AND year IS NOT NULL AND team_name IS NOT NULL
    GROUP BY year, team_name
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY median_stop)::int AS place FROM teams
