-- uses: loaded_records
WITH names AS (
    SELECT *, unnest(json_keys(record)) AS field_name, unnest(range(len(json_keys(record)))) AS field_index
    FROM loaded_records
), texts AS (
    SELECT * EXCLUDE (record), json_extract_string(record, '/' || field_name) AS text FROM names
)
SELECT *,
       if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS bigint), NULL) AS id,
       try_cast(id AS int) AS whole,
       if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(text AS double), NULL)
           AS number,
       CASE WHEN text SIMILAR TO
                 '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            THEN try_cast(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS timestamptz)
       END AS instant
FROM texts
