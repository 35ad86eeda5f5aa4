-- uses: typed_records
SELECT *, CASE WHEN record_key IS NULL THEN 'no_key'
               WHEN row_number() OVER (PARTITION BY endpoint, record_key ORDER BY response_id, record_index) = 1
               THEN 'accepted' ELSE 'duplicate' END AS verdict
FROM typed_records
