WITH entries AS (
    SELECT session_key, year, team_name, driver_number, min(lap_duration) AS best
    FROM laps JOIN drivers USING (session_key, driver_number) JOIN sessions USING (session_key)
    WHERE session_type = 'Qualifying' AND lap_duration IS NOT NULL GROUP BY ALL
)
SELECT year, team_name, a.driver_number AS driver_a, b.driver_number AS driver_b, count(*) AS duels,
       count(*) FILTER (a.best < b.best) AS wins_a, count(*) FILTER (a.best > b.best) AS wins_b,
       avg(a.best - b.best) AS mean_gap
FROM entries a JOIN entries b USING (session_key, year, team_name)
WHERE a.driver_number < b.driver_number GROUP BY ALL
