-- uses: load_units, typed_records, stored_keys
WITH judged AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, record_key ORDER BY response_id, record_index) AS place
    FROM typed_records SEMI JOIN load_units USING (response_id)
), known AS (
    SELECT session_key, driver_number, true AS known FROM drivers
    UNION SELECT session_key, driver_number, true FROM judged WHERE endpoint = 'drivers'
)
SELECT response_id, endpoint,
       CASE WHEN record_key IS NULL THEN 'rejected' WHEN place > 1 THEN 'duplicate'
            WHEN known IS NULL THEN 'rejected' WHEN stored THEN 'stored' ELSE 'inserted' END AS fate
FROM judged
LEFT JOIN known USING (session_key, driver_number)
LEFT JOIN (SELECT *, true AS stored FROM stored_keys) USING (endpoint, record_key)
