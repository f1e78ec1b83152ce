-- uses: song_sides
SELECT account_id, change_date, 'ADD' AS change_type, sid, NULL::BOOLEAN AS old_available,
       available AS new_available, name AS old_name, name AS new_name
FROM (FROM song_sides WHERE is_new)
ANTI JOIN (FROM song_sides WHERE NOT is_new) USING (account_id, change_date, sid)
