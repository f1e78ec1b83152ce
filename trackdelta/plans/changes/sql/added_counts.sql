-- uses: memberships_added, playlist_sides
SELECT account_id, change_date, pid, name, count(*) AS songs_added
FROM memberships_added JOIN playlist_sides USING (account_id, change_date, pid)
WHERE is_new
GROUP BY ALL
