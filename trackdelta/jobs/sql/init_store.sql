WITH copies AS (
    SELECT 'playlist_snapshots' AS table_name, count(*) AS n,
           name IS NULL OR subscribed IS NULL OR track_count IS NULL AS flagged
    FROM playlist_snapshots GROUP BY capture_id, pid, name, subscribed, track_count, cover_url
    UNION ALL SELECT 'song_snapshots', count(*), name IS NULL
              FROM song_snapshots GROUP BY capture_id, sid, name, available
    UNION ALL SELECT 'membership_snapshots', count(*), false FROM membership_snapshots t GROUP BY t
    UNION ALL SELECT 'captures', count(*), false FROM captures t GROUP BY t
    UNION ALL SELECT 'playlist_log', count(*), false FROM playlist_log t GROUP BY t
    UNION ALL SELECT 'song_log', count(*), false FROM song_log t GROUP BY t
    UNION ALL SELECT 'membership_log', count(*), false FROM membership_log t GROUP BY t
    UNION ALL SELECT 'playlist_catalog', count(*), false FROM playlist_catalog t GROUP BY t
    UNION ALL SELECT 'song_catalog', count(*), false FROM song_catalog t GROUP BY t
), names AS (
    SELECT unnest(['captures', 'playlist_snapshots', 'song_snapshots', 'membership_snapshots', 'playlist_log',
                   'song_log', 'membership_log', 'playlist_catalog', 'song_catalog']) AS table_name
)
SELECT table_name, count(n) AS stored_rows, coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (flagged) AS flagged_rows
FROM names LEFT JOIN copies USING (table_name)
GROUP BY ALL
