-- uses: training_set
WITH drawn AS (
    SELECT circuit_key, session_key,
           ('0x' || left(md5(concat_ws('|', 99, circuit_key, session_key)), 8))::bigint / pow(2, 32) AS draw,
           if(draw <= 0.8, 'train', 'test') AS split, count(*) AS lap_count
    FROM training_set GROUP BY circuit_key, session_key
)
SELECT *, sum(lap_count) OVER (PARTITION BY split)::bigint AS split_lap_count FROM drawn
