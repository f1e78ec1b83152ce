-- uses: membership_diff
WITH timely_days AS (
    SELECT account_id, snapshot_date, max(capture_id) AS capture_id,
           lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS next_date
    FROM captures c
    WHERE NOT EXISTS (FROM captures o
                      WHERE o.account_id = c.account_id AND o.snapshot_date > c.snapshot_date
                        AND o.logged_at < c.logged_at)
    GROUP BY account_id, snapshot_date
), members AS (
    FROM timely_days JOIN membership_snapshots USING (capture_id)
), timely_log AS (
    (SELECT account_id, snapshot_date AS change_date, 'ADD' AS change_type, sid, pid FROM members
     EXCEPT SELECT account_id, next_date, 'ADD', sid, pid FROM members)
    UNION ALL
    (SELECT account_id, next_date, 'DEL', sid, pid FROM members WHERE next_date IS NOT NULL
     EXCEPT SELECT account_id, snapshot_date, 'DEL', sid, pid FROM members)
)
SELECT *, 'retract' AS action FROM (FROM timely_log EXCEPT FROM membership_diff)
UNION ALL
SELECT *, 'insert' FROM (FROM membership_diff EXCEPT FROM timely_log)
