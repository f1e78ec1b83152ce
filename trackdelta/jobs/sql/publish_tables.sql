-- uses: snapshot_days
SELECT table_name, data_date, count(DISTINCT account_id) AS n_accounts, count(*) AS n_rows
FROM (
    SELECT 'captures' AS table_name, snapshot_date AS data_date, account_id FROM captures
    UNION ALL SELECT 'playlist_snapshots', snapshot_date, account_id
              FROM snapshot_days JOIN (SELECT DISTINCT * FROM playlist_snapshots) USING (capture_id)
    UNION ALL SELECT 'song_snapshots', snapshot_date, account_id
              FROM snapshot_days JOIN (SELECT DISTINCT * FROM song_snapshots) USING (capture_id)
    UNION ALL SELECT 'membership_snapshots', snapshot_date, account_id
              FROM snapshot_days JOIN (SELECT DISTINCT * FROM membership_snapshots) USING (capture_id)
    UNION ALL SELECT 'playlist_log', change_date, account_id FROM playlist_log
    UNION ALL SELECT 'song_log', change_date, account_id FROM song_log
    UNION ALL SELECT 'membership_log', change_date, account_id FROM membership_log
    UNION ALL SELECT 'playlist_catalog', NULL, account_id FROM playlist_catalog
    UNION ALL SELECT 'song_catalog', NULL, account_id FROM song_catalog
)
GROUP BY ALL
