-- uses: chunk_records
SELECT session_key, driver_number, meeting_key, date, whole['rpm'] AS rpm, whole['speed'] AS speed,
       whole['n_gear'] AS n_gear, whole['throttle'] AS throttle, whole['brake'] AS brake, whole['drs'] AS drs
FROM chunk_records ANTI JOIN car_data USING (session_key, driver_number, date) WHERE endpoint = 'car_data'
