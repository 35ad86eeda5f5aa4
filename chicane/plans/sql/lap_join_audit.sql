WITH counted AS (
    SELECT *,
           (SELECT count(DISTINCT stint_number) FROM stints
            WHERE session_key = l.session_key AND driver_number = l.driver_number
              AND l.lap_number BETWEEN lap_start AND lap_end) AS covering,
           (SELECT count(DISTINCT date) FROM pit
            WHERE session_key = l.session_key AND driver_number = l.driver_number
              AND lap_number = l.lap_number) AS stops,
           lap_number::bigint - 1
               - lag(lap_number) OVER (PARTITION BY session_key, driver_number ORDER BY lap_number) AS skipped
    FROM (SELECT DISTINCT * FROM laps) l
)
SELECT session_key, count(*) AS lap_count, count(*) FILTER (covering = 0) AS uncovered,
       count(*) FILTER (covering > 1) AS overlapped, count(*) FILTER (stops > 1) AS multi_stop,
       count(*) - count(lap_duration) AS untimed, coalesce(sum(skipped), 0)::bigint AS missing_laps
FROM counted GROUP BY session_key
