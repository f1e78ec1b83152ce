-- uses: repair_playlist_changes, repair_song_changes
SELECT 'playlist' AS log_name, account_id, change_date, change_type, pid AS id, old_name, new_name, false AS rescued
FROM repair_playlist_changes
UNION ALL
SELECT 'song', account_id, change_date, r.change_type, sid, r.old_name, r.new_name,
       l.change_type = 'DEL' AND l.new_name IS NULL AND l.old_name IS NOT NULL
FROM repair_song_changes r JOIN song_log l USING (account_id, change_date, sid)
