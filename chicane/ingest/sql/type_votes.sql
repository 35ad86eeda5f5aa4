-- uses: record_fields
SELECT *, CASE WHEN regexp_full_match(text, '\s*[+-]?\d+\s*') THEN 'INT'
               WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN 'FLOAT'
               WHEN regexp_full_match(text, '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*')
                    AND try_cast(trim(text) AS timestamp) IS NOT NULL THEN 'DATE'
               ELSE 'TEXT' END AS vote
FROM record_fields
