-- uses: endpoint_schema_profile, type_votes, loaded_records
WITH firsts AS (
    SELECT response_id, record_index FROM loaded_records
    QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY response_id, record_index) <= 50
), sampled AS (
    SELECT endpoint, field_name, count(*) AS votes,
           CASE WHEN bool_and(vote = 'INT') THEN 'INT' WHEN bool_or(vote = 'FLOAT') THEN 'FLOAT'
                WHEN bool_and(vote = 'DATE') THEN 'DATE' ELSE 'TEXT' END AS sample_type
    FROM type_votes SEMI JOIN firsts USING (response_id, record_index) GROUP BY endpoint, field_name
)
SELECT endpoint, field_name, coalesce(votes, 0) AS sample_votes, sample_type, inferred_type AS full_type,
       CASE WHEN sample_type IS NULL THEN 'unseen'
            WHEN sample_type = inferred_type THEN 'same' ELSE 'changed' END AS drift
FROM endpoint_schema_profile LEFT JOIN sampled USING (endpoint, field_name)
