-- uses: training_set, split_by_session
SELECT * FROM training_set JOIN split_by_session USING (circuit_key, session_key)
