WITH strategies AS (
    SELECT session_key, driver_number, circuit_key,
           string_agg(coalesce(compound, '?'), '>' ORDER BY stint_number) AS strategy
    FROM (SELECT DISTINCT * FROM stints) JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND circuit_key IS NOT NULL GROUP BY ALL
), finishes AS (
    SELECT session_key, driver_number, arg_max(position, date) AS finish
    FROM positions WHERE position IS NOT NULL GROUP BY ALL
)
SELECT circuit_key, strategy, count(*) AS uses, count(*) FILTER (finish = 1) AS wins, avg(finish) AS mean_finish
FROM strategies LEFT JOIN finishes USING (session_key, driver_number) GROUP BY ALL
