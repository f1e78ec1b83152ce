WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY sid, account_id ORDER BY captured_at DESC, capture_id DESC) AS recency
    FROM (SELECT DISTINCT * FROM song_snapshots) JOIN captures USING (capture_id)
)
SELECT sid, last(name ORDER BY captured_at, capture_id) FILTER (name IS NOT NULL) AS name,
       count(DISTINCT name) AS n_names, min(captured_at) AS first_seen, max(captured_at) AS last_seen,
       count(DISTINCT account_id) AS n_accounts, count(*) FILTER (recency = 1 AND NOT available) AS n_blocked
FROM sightings
GROUP BY sid
