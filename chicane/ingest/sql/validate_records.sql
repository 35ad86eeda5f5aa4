-- uses: judged_records
SELECT response_id, record_index, endpoint, session_key, driver_number, verdict FROM judged_records
