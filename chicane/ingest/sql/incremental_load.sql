-- uses: load_units, load_fates
SELECT meeting_key, session_key, table_name, outcome, fetched,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'inserted') AS inserted
FROM load_units LEFT JOIN load_fates USING (response_id)
GROUP BY ALL
