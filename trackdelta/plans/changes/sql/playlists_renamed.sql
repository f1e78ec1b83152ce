-- uses: playlist_sides
SELECT account_id, change_date, 'CHG' AS change_type, pid, o.name AS old_name, n.name AS new_name
FROM playlist_sides o JOIN playlist_sides n USING (account_id, change_date, pid)
WHERE NOT o.is_new AND n.is_new AND o.name IS DISTINCT FROM n.name
