SELECT response_id, endpoint, NULL::bigint AS page_number, NULL::bigint AS meeting_key, session_key, driver_number,
       date_from, fetched_at, status, retry_after, body
FROM repair_responses
