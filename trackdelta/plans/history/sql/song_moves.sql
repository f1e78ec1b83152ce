SELECT account_id, change_date, sid, list(pid ORDER BY pid) FILTER (change_type = 'DEL') AS from_pids,
       list(pid ORDER BY pid) FILTER (change_type = 'ADD') AS to_pids
FROM membership_log JOIN playlist_catalog USING (account_id, pid)
WHERE NOT subscribed
GROUP BY ALL
HAVING len(from_pids) > 0 AND len(to_pids) > 0
