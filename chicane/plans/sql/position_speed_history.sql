SELECT driver_number, session_key, meeting_key, p.date AS position_time, position, first(speed ORDER BY c.date) AS speed
FROM (SELECT *, date_trunc('second', date) AS second FROM positions) p
JOIN (SELECT *, date_trunc('second', date) AS second FROM car_data) c
     USING (session_key, driver_number, meeting_key, second)
GROUP BY ALL
