-- uses: payloads, extract_playlists, overflow_batches
WITH needed AS (
    SELECT capture_id, 'listing' AS kind, account_id::VARCHAR AS request_key FROM fetch_runs
    UNION SELECT capture_id, 'detail', pid::VARCHAR FROM extract_playlists WHERE pid IS NOT NULL
    UNION SELECT capture_id, 'songs', ids FROM overflow_batches
)
SELECT capture_id, kind, request_key, count(seq) AS attempts
FROM needed LEFT JOIN payloads USING (capture_id, kind, request_key)
WHERE capture_id IN (SELECT capture_id FROM fetch_runs)
GROUP BY ALL
HAVING count(*) FILTER (verdict = 'valid') = 0
