SELECT capture_id, pid, subscribed, track_count, count(DISTINCT sid) AS stored_songs
FROM playlist_snapshots LEFT JOIN membership_snapshots USING (capture_id, pid)
GROUP BY ALL
