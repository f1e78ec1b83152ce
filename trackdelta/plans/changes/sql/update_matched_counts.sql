-- uses: logged_counts
SELECT l.* REPLACE (if(c.songs_added > 0, c.songs_added, l.songs_added) AS songs_added,
                    if(c.songs_deleted > 0, c.songs_deleted, l.songs_deleted) AS songs_deleted)
FROM playlist_log l LEFT JOIN logged_counts c USING (account_id, change_date, pid)
