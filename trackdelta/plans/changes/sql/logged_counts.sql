SELECT account_id, change_date, pid, count(*) FILTER (change_type = 'ADD') AS songs_added,
       count(*) FILTER (change_type = 'DEL') AS songs_deleted
FROM membership_log
WHERE change_type IN ('ADD', 'DEL')
GROUP BY ALL
