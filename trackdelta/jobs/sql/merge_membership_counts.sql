-- uses: update_matched_counts, conform_table
SELECT u.*, if((u.songs_added, u.songs_deleted) = (l.songs_added, l.songs_deleted), 'kept', 'updated') AS action
FROM update_matched_counts u JOIN playlist_log l USING (account_id, change_date, pid)
UNION ALL
SELECT *, 'inserted' FROM conform_table ANTI JOIN playlist_log USING (account_id, change_date, pid)
