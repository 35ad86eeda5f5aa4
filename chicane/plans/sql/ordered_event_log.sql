-- uses: feed_events
SELECT row_number() OVER (ORDER BY date, feed, session_key, driver_number) AS event_number, * EXCLUDE (meeting_key)
FROM feed_events
