-- uses: settled_answers
SELECT * EXCLUDE (parameters, fetched_at, document) FROM settled_answers
