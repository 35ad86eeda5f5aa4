WITH tries AS (
    SELECT *, row_number() OVER (request ORDER BY response_id) AS n, min(response_id) OVER request AS request_id,
           status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS retryable
    FROM api_responses
    WINDOW request AS (PARTITION BY endpoint, page_number, meeting_key, session_key, driver_number, date_from)
), endings AS (
    SELECT request_id, least(5, coalesce(min(n) FILTER (NOT retryable), max(n))) AS n FROM tries GROUP BY ALL
), last_tries AS (
    SELECT *, if(json_valid(body), body, 'null')::json AS document FROM tries JOIN endings USING (request_id, n)
)
SELECT response_id, endpoint, page_number, meeting_key, session_key, driver_number, date_from,
       n::int AS attempts, status,
       CASE WHEN retryable THEN 'exhausted'
            WHEN status <> 200 THEN 'refused'
            WHEN json_type(document) <> 'ARRAY' THEN 'malformed'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) <> ['OBJECT'] THEN 'malformed'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', json_array_length(document), 0)::bigint AS records,
       (SELECT coalesce(sum(if(e.status = 429 AND e.retry_after IS NOT NULL, e.retry_after, 2 * e.n)), 0)
        FROM tries e WHERE e.request_id = l.request_id AND e.n < l.n)::bigint AS wait_seconds,
       concat_ws(',', if(page_number IS NULL, NULL, 'page'), if(meeting_key IS NULL, NULL, 'meeting'),
                 if(session_key IS NULL, NULL, 'session'), if(driver_number IS NULL, NULL, 'driver'),
                 if(date_from IS NULL, NULL, 'date')) AS parameters,
       fetched_at, document
FROM last_tries l
