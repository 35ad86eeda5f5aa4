-- uses: typed_laps, judged_records
SELECT session_key, driver_number, meeting_key, lap_number, date_start, lap_duration, is_pit_out_lap,
       i1_speed, i2_speed, st_speed, duration_sector_1, duration_sector_2, duration_sector_3, false AS is_new
FROM typed_laps
UNION ALL
SELECT session_key, driver_number, meeting_key, lap_number, instant['date_start'], number['lap_duration'],
       CASE text['is_pit_out_lap'] WHEN 'true' THEN true WHEN 'false' THEN false END,
       whole['i1_speed'], whole['i2_speed'], whole['st_speed'],
       number['duration_sector_1'], number['duration_sector_2'], number['duration_sector_3'], true
FROM (SELECT *, whole['lap_number'] AS lap_number FROM judged_records WHERE endpoint = 'laps' AND verdict = 'accepted')
ANTI JOIN laps USING (session_key, driver_number, lap_number)
