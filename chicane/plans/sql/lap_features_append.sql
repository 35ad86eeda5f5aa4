-- uses: lap_features
SELECT session_key, count(*) FILTER (whole AND early) AS added_first,
       count(*) FILTER (whole AND NOT early) AS added_second,
       count(*) FILTER (whole) AS stored, count(*) FILTER (NOT whole) AS quarantined
FROM (SELECT session_key, date IS NOT NULL AND circuit_key IS NOT NULL AS whole,
             coalesce(session_type IN ('Practice', 'Qualifying'), false) AS early FROM lap_features)
GROUP BY session_key
