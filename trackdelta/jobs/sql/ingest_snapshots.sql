-- uses: capture_admission, extract_playlists, extract_songs, extract_memberships
SELECT capture_id, account_id, snapshot_date, pid, p.name AS playlist_name, subscribed, track_count,
       sid, s.name AS song_name, available
FROM capture_admission
JOIN extract_playlists p USING (capture_id)
LEFT JOIN extract_memberships USING (capture_id, pid)
LEFT JOIN extract_songs s USING (capture_id, sid)
WHERE status = 'accepted'
