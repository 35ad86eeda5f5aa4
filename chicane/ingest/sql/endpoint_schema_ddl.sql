-- uses: endpoint_schema_profile, record_fields
WITH lines AS (
    SELECT endpoint, min([response_id, record_index, field_index]) AS first_seen,
           '  `' || field_name || '` '
               || CASE inferred_type WHEN 'INT' THEN 'INTEGER' WHEN 'FLOAT' THEN 'REAL' ELSE inferred_type END AS line
    FROM endpoint_schema_profile JOIN record_fields USING (endpoint, field_name)
    GROUP BY endpoint, field_name, inferred_type
)
SELECT endpoint, count(*)::int AS field_count,
       'CREATE TABLE ' || endpoint || ' (' || chr(10)
           || string_agg(line, ',' || chr(10) ORDER BY first_seen) || chr(10) || ');' AS ddl
FROM lines GROUP BY endpoint
