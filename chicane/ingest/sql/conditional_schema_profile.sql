-- uses: loaded_records, typed_records, type_votes
WITH matching AS (
    SELECT response_id, record_index, count(*) OVER (PARTITION BY endpoint) AS matched_records
    FROM loaded_records LEFT JOIN typed_records USING (response_id, record_index, endpoint)
    WHERE CASE endpoint
        WHEN 'car_data' THEN whole['speed'] >= 315 AND whole['drs'] = 12
        WHEN 'intervals' THEN number['interval'] < 0.005
        WHEN 'laps' THEN whole['lap_number'] = 8
        WHEN 'meetings' THEN whole['year'] = 2023
        WHEN 'pit' THEN number['pit_duration'] < 26
        WHEN 'position' THEN whole['position'] = 3
        WHEN 'race_control' THEN text['flag'] = 'BLACK AND WHITE'
            AND date >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND date < TIMESTAMPTZ '2023-09-01 00:00:00+00'
        WHEN 'sessions' THEN text['session_name'] = 'Sprint' AND whole['year'] = 2023
        WHEN 'stints' THEN whole['tyre_age_at_start'] >= 3 AND whole['lap_end'] = 20
        WHEN 'weather' THEN whole['wind_direction'] >= 130 AND number['track_temperature'] >= 52
        ELSE true END
)
SELECT endpoint, field_name, matched_records,
       count(*) FILTER (vote = 'INT') AS int_votes, count(*) FILTER (vote = 'FLOAT') AS float_votes,
       count(*) FILTER (vote = 'DATE') AS date_votes, count(*) FILTER (vote = 'TEXT') AS text_votes,
       CASE WHEN int_votes = count(*) THEN 'INT' WHEN float_votes > 0 THEN 'FLOAT'
            WHEN date_votes = count(*) THEN 'DATE' ELSE 'TEXT' END AS inferred_type
FROM type_votes JOIN matching USING (response_id, record_index) GROUP BY endpoint, field_name, matched_records
