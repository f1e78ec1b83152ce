-- uses: payloads, request_outcomes
WITH tried AS (
    SELECT capture_id, kind, request_key, verdict = 'valid' AS valid, row_number() OVER request AS attempt,
           (epoch_us(received_at) - epoch_us(lag(received_at) OVER request)) / 1e6 AS waited
    FROM payloads WINDOW request AS (PARTITION BY capture_id, kind, request_key ORDER BY seq)
)
SELECT kind, attempt::INT AS attempt, count(*) AS n_requests, count(*) FILTER (valid) AS n_succeeded,
       n_succeeded / n_requests AS success_rate, avg(waited) AS mean_wait_seconds
FROM tried JOIN request_outcomes USING (capture_id, kind, request_key)
WHERE attempt <= attempts
GROUP BY kind, attempt
