-- uses: request_outcomes
SELECT capture_id, kind, count(*) AS n_requests, count(*) FILTER (status = 'ok' AND attempts = 1) AS first_try,
       count(*) FILTER (status = 'ok' AND attempts > 1) AS after_retry,
       count(*) FILTER (status = 'exhausted') AS exhausted, count(*) FILTER (status = 'pending') AS pending
FROM request_outcomes
GROUP BY ALL
