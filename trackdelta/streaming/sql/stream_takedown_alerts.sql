-- uses: current_memberships
SELECT account_id, change_date, sid, if(new_available, 'restored', 'taken_down') AS alert, new_name AS name,
       list(pid ORDER BY pid) AS pids
FROM song_log JOIN current_memberships USING (account_id, sid)
WHERE change_type = 'CHG' AND old_available <> new_available AND subscribed IS NOT TRUE
GROUP BY ALL
