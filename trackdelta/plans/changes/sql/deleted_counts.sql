-- uses: memberships_deleted, playlist_sides
SELECT account_id, change_date, pid, name, count(*) AS songs_deleted
FROM memberships_deleted JOIN playlist_sides USING (account_id, change_date, pid)
WHERE NOT is_new
GROUP BY ALL
