-- uses: latest_captures
WITH replayed AS (
    SELECT account_id, pid, sid
    FROM membership_log JOIN latest_captures USING (account_id) JOIN captures USING (account_id, capture_id)
    WHERE change_type IN ('ADD', 'DEL') AND change_date <= captures.snapshot_date
    GROUP BY ALL HAVING arg_max(change_type, change_date) = 'ADD'
), seen AS (
    SELECT account_id, pid, sid FROM latest_captures JOIN membership_snapshots USING (capture_id)
)
SELECT *, 'ADD' AS change_type FROM (FROM seen EXCEPT FROM replayed)
UNION ALL
SELECT *, 'DEL' FROM (FROM replayed EXCEPT FROM seen)
