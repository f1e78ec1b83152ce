-- uses: playlist_changes, song_diff, membership_diff
SELECT log_name, account_id, change_date, change_type, pid, sid, old_name, new_name, old_available, new_available,
       songs_added, songs_deleted
FROM (SELECT 'playlist' AS log_name, * FROM playlist_changes
      UNION ALL BY NAME SELECT 'song' AS log_name, * FROM song_diff
      UNION ALL BY NAME SELECT 'membership' AS log_name, * FROM membership_diff)
