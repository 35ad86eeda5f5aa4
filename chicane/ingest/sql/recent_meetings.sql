-- uses: judged_records
SELECT meeting_key FROM judged_records WHERE endpoint = 'meetings' AND verdict = 'accepted' AND whole['year'] > 2020
