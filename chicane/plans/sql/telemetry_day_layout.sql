SELECT make_timestamp(epoch_us(date))::date AS event_day, session_key, count(*) AS samples,
       count(DISTINCT driver_number) AS drivers, min(date) AS first_time, max(date) AS last_time,
       coalesce(sum(speed), 0)::bigint AS speed_sum
FROM (SELECT DISTINCT * FROM car_data) GROUP BY 1, 2
