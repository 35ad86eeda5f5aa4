WITH sorted AS (
    SELECT session_key, count(*) AS samples, list(speed ORDER BY speed) AS speeds
    FROM (SELECT DISTINCT * FROM car_data) WHERE speed IS NOT NULL GROUP BY session_key
)
SELECT session_key, samples, speeds[samples] AS top_speed, speeds[(samples * 5 + 99) // 100] AS p05,
       speeds[(samples * 50 + 99) // 100] AS p50, speeds[(samples * 95 + 99) // 100] AS p95
FROM sorted
