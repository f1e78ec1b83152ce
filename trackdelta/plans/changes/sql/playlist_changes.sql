-- uses: playlist_diff, added_counts, deleted_counts, propagate_song_changes
WITH through_songs AS (
    SELECT account_id, change_date, pid, name FROM added_counts
    UNION SELECT account_id, change_date, pid, name FROM deleted_counts
    UNION SELECT account_id, change_date, pid, name FROM propagate_song_changes
), changed AS (
    FROM playlist_diff
    UNION ALL
    SELECT account_id, change_date, 'CHG', pid, name, name
    FROM through_songs ANTI JOIN playlist_diff USING (account_id, change_date, pid)
)
SELECT changed.*, coalesce(a.songs_added, 0) AS songs_added, coalesce(d.songs_deleted, 0) AS songs_deleted
FROM changed
LEFT JOIN added_counts a USING (account_id, change_date, pid)
LEFT JOIN deleted_counts d USING (account_id, change_date, pid)
