-- uses: type_votes
SELECT endpoint, field_name,
       count(*) FILTER (vote = 'INT') AS int_votes, count(*) FILTER (vote = 'FLOAT') AS float_votes,
       count(*) FILTER (vote = 'DATE') AS date_votes, count(*) FILTER (vote = 'TEXT') AS text_votes,
       count(*) - count(text) AS null_votes,
       CASE WHEN int_votes = count(*) THEN 'INT' WHEN float_votes > 0 THEN 'FLOAT'
            WHEN date_votes = count(*) THEN 'DATE' ELSE 'TEXT' END AS inferred_type,
       CASE WHEN count(text) = 0 THEN 'TEXT' WHEN int_votes = count(text) THEN 'INT' WHEN float_votes > 0 THEN 'FLOAT'
            WHEN date_votes = count(text) THEN 'DATE' ELSE 'TEXT' END AS type_ignoring_nulls
FROM type_votes GROUP BY endpoint, field_name
