-- uses: decoded_events
SELECT topic, session_key, count(*) AS messages, count(*) FILTER (delay > 60) AS late,
       count(*) FILTER (delay < 0) AS dated_ahead, avg(delay) AS mean_delay,
       max(delay) FILTER (delay <= 60) AS max_accepted_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM decoded_events)
WHERE verdict IN ('ok', 'late') GROUP BY ALL
