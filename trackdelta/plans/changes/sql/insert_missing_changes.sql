-- uses: conform_table
FROM playlist_log UNION ALL FROM conform_table ANTI JOIN playlist_log USING (account_id, change_date, pid)
