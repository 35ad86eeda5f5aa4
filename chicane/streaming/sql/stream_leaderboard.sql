-- uses: decoded_events
SELECT session_key, driver_number, first(position ORDER BY event_time DESC, message_id DESC) AS position,
       max(event_time) AS position_time, min(position) AS best_position, broadcast_name, team_name
FROM decoded_events LEFT JOIN drivers USING (session_key, driver_number)
WHERE verdict = 'ok' AND position IS NOT NULL GROUP BY ALL
