-- uses: payloads
WITH requests AS (
    SELECT capture_id, kind, request_key, count(*) AS n_responses,
           min(attempt) FILTER (verdict = 'valid' AND attempt <= 5) AS ok_attempt,
           min(seq) FILTER (verdict = 'valid' AND attempt <= 5) AS ok_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY capture_id, kind, request_key ORDER BY seq) AS attempt
          FROM payloads)
    GROUP BY ALL
)
SELECT capture_id, kind, request_key,
       CASE WHEN ok_seq IS NOT NULL THEN 'ok' WHEN n_responses >= 5 THEN 'exhausted' ELSE 'pending' END AS status,
       coalesce(ok_attempt, least(n_responses, 5))::INT AS attempts, ok_seq, n_responses
FROM requests
