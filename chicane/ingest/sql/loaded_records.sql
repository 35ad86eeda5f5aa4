-- uses: settled_answers
SELECT response_id, endpoint, unnest(range(records))::int AS record_index,
       unnest(json_extract(document, '$[*]')) AS record
FROM settled_answers WHERE outcome = 'loaded'
