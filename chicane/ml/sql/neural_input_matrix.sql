-- uses: neural_laps
WITH with_tires AS (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(current_tire))), [])
               FROM neural_laps WHERE split <> 'test') AS tires
    FROM neural_laps
)
SELECT session_key, driver_number, lap_number, split,
       if(list_contains(tires, current_tire), 'tire_' || current_tire, NULL) AS dummy_name,
       ([previous_lap_time, current_lap_time, lap_time_delta, accumulated_time, laps_on_current_tire, box_stops]
           || [if(tire = current_tire, 1, 0)::double FOR tire IN tires])::float[] AS inputs,
       next_lap_time::float AS label
FROM with_tires
