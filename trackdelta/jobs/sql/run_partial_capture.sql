-- uses: capture_admission, capture_gaps, extract_memberships
WITH days AS (
    FROM (SELECT capture_id, account_id, snapshot_date, false AS is_new_run FROM captures
          UNION ALL
          SELECT capture_id, account_id, snapshot_date, true FROM capture_admission
          WHERE status IN ('accepted', 'incomplete'))
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY account_id, snapshot_date)
), members AS (
    SELECT account_id, snapshot_date, next_date, pid, sid
    FROM (SELECT *, lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS next_date FROM days)
    JOIN (SELECT capture_id, false AS is_new_run, pid, sid FROM membership_snapshots
          UNION SELECT capture_id, true, pid, sid FROM extract_memberships) USING (capture_id, is_new_run)
), changes AS (
    (SELECT account_id, snapshot_date, 'ADD' AS change_type, pid, sid FROM members
     EXCEPT SELECT account_id, next_date, 'ADD', pid, sid FROM members)
    UNION ALL
    (SELECT account_id, next_date, 'DEL', pid, sid FROM members
     EXCEPT SELECT account_id, snapshot_date, 'DEL', pid, sid FROM members)
)
SELECT account_id, snapshot_date AS change_date, change_type, pid, sid, capture_id,
       change_type = 'DEL' AND EXISTS (
           FROM capture_gaps g
           WHERE g.capture_id = days.capture_id AND (kind = 'listing' OR kind = 'detail' AND request_key = pid::VARCHAR)
       ) AS doubtful
FROM changes JOIN days USING (account_id, snapshot_date)
WHERE is_new_run
