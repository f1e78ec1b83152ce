WITH entries AS (
    SELECT 'playlist' AS log_name, account_id, change_date, pid, NULL::BIGINT AS sid, change_type FROM playlist_log
    UNION ALL SELECT 'song', account_id, change_date, NULL, sid, change_type FROM song_log
    UNION ALL SELECT 'membership', account_id, change_date, pid, sid, change_type FROM membership_log
)
SELECT log_name, account_id, change_date, pid, sid,
       CASE change_type WHEN 'ADD' THEN 'added_while_present' WHEN 'DEL' THEN 'deleted_while_absent'
            ELSE 'changed_while_absent' END AS problem,
       lag(change_date) OVER entity AS previous_date, lag(change_type) OVER entity AS previous_type
FROM entries
WHERE change_type IN ('ADD', 'DEL', 'CHG')
WINDOW entity AS (PARTITION BY log_name, account_id, pid, sid ORDER BY change_date)
QUALIFY (change_type = 'ADD') = coalesce(previous_type IN ('ADD', 'CHG'), false)
