-- uses: typed_sessions
SELECT session_key, t.date_start AS start_time, t.date_end AS end_time,
       if(t.date_start IS NULL, NULL, replace(left(s.date_start, 19), 'T', ' ')) AS written_start,
       CASE WHEN regexp_full_match(s.gmt_offset, '[+-]?([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN strftime(make_timestamp(epoch_us(t.date_start) + if(s.gmt_offset LIKE '-%', -1, 1)
                                         * epoch_us(try_cast(right(s.gmt_offset, 8) AS time))), '%Y-%m-%d %H:%M:%S')
       END AS local_start,
       year(make_timestamp(epoch_us(t.date_start)))::int AS season,
       (epoch_us(t.date_end) - epoch_us(t.date_start)) / 1e6 AS length_seconds
FROM sessions s JOIN typed_sessions t USING (session_key)
