-- uses: sided_training_set
WITH ranking AS (
    SELECT current_tire, row_number() OVER (ORDER BY count(*) DESC, current_tire) - 1 AS place
    FROM sided_training_set WHERE split = 'train' GROUP BY current_tire
), indexed AS (
    SELECT *, (SELECT count(*) FROM ranking) AS k FROM sided_training_set LEFT JOIN ranking USING (current_tire)
)
SELECT session_key, driver_number, lap_number, split, current_tire, coalesce(place, k)::int AS tire_index,
       [previous_lap_time, current_lap_time, lap_time_delta, accumulated_time, laps_on_current_tire, box_stops]
           || [if(i = place, 1, 0)::double FOR i IN range(k)] AS features,
       next_lap_time
FROM indexed
