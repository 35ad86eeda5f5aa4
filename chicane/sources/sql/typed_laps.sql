SELECT DISTINCT * REPLACE (
       CASE WHEN date_start SIMILAR TO
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            THEN try_cast(date_start || if(regexp_matches(date_start, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS timestamptz)
       END AS date_start,
       CASE is_pit_out_lap WHEN 'true' THEN true WHEN 'false' THEN false END AS is_pit_out_lap)
FROM laps
