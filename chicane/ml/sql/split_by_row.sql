-- uses: lap_features
SELECT session_key, driver_number, lap_number,
       if(('0x' || left(md5(concat_ws('|', 99, session_key, driver_number, lap_number)), 8))::bigint
          / pow(2, 32) <= 0.8, 'train', 'test') AS split
FROM lap_features
WHERE current_lap_time + previous_lap_time + lap_time_delta + accumulated_time IS NOT NULL
  AND current_tire <> 'TEST_UNKNOWN'
