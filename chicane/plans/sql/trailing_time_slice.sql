-- uses: feed_events
WITH aged AS (
    SELECT *, (SELECT epoch_us(max(p.date)) FROM positions p SEMI JOIN car_data USING (session_key, driver_number))
              - epoch_us(date) AS age
    FROM feed_events
)
SELECT * EXCLUDE (age) FROM aged WHERE age >= 0 AND (age < 30000000 OR age = 30000000 AND feed = 'car_data')
