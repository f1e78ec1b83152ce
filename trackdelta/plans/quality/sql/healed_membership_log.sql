-- uses: false_deletions
WITH faked AS (
    SELECT f.account_id, f.pid, d.sid, unnest([f.change_date, f.next_date]) AS change_date
    FROM false_deletions f
    JOIN membership_log d USING (account_id, pid, change_date)
    JOIN membership_log a ON (a.account_id, a.pid, a.sid, a.change_date) = (f.account_id, f.pid, d.sid, f.next_date)
    WHERE suspect AND d.change_type = 'DEL' AND a.change_type = 'ADD'
)
FROM membership_log ANTI JOIN faked USING (account_id, pid, sid, change_date) WHERE change_type IN ('ADD', 'DEL')
