-- uses: payloads
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, kind, count(*) AS n_responses,
       count(*) FILTER (verdict <> 'valid') AS n_failed, n_failed / n_responses AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM payloads)
GROUP BY window_start, kind
