-- uses: playlist_sizes
SELECT capture_id, account_id, snapshot_date, pid, track_count, stored_songs,
       CASE WHEN track_count IS NULL THEN 'no_count' WHEN stored_songs = 0 THEN 'empty'
            WHEN stored_songs < track_count THEN 'short' ELSE 'long' END AS finding
FROM playlist_sizes JOIN captures USING (capture_id)
WHERE track_count IS DISTINCT FROM stored_songs
