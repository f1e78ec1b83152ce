-- uses: song_sides
SELECT account_id, change_date, 'DEL' AS change_type, sid, available AS old_available,
       NULL::BOOLEAN AS new_available, name AS old_name, name AS new_name
FROM (FROM song_sides WHERE NOT is_new)
ANTI JOIN (FROM song_sides WHERE is_new) USING (account_id, change_date, sid)
