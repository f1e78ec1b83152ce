-- uses: logged_counts
SELECT account_id, change_date, 'CHG' AS change_type, pid, name AS old_name, name AS new_name,
       songs_added, songs_deleted
FROM logged_counts JOIN playlist_catalog USING (account_id, pid)
