-- uses: settled_answers
SELECT endpoint, count(*) AS requests, count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'empty') AS empty, count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'refused') AS refused, count(*) FILTER (outcome = 'exhausted') AS exhausted,
       sum(attempts - 1)::bigint AS retries, sum(wait_seconds)::bigint AS wait_seconds, sum(records)::bigint AS records
FROM settled_answers GROUP BY endpoint
