-- uses: playlist_sides
SELECT account_id, change_date, 'DEL' AS change_type, pid, name AS old_name, name AS new_name
FROM (FROM playlist_sides WHERE NOT is_new)
ANTI JOIN (FROM playlist_sides WHERE is_new) USING (account_id, change_date, pid)
