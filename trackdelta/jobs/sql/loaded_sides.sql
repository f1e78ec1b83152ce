-- uses: loaded_captures
WITH days AS (
    FROM loaded_captures QUALIFY capture_id = max(capture_id) OVER (PARTITION BY account_id, snapshot_date)
)
SELECT account_id, snapshot_date AS change_date, true AS is_new, capture_id, is_new_run FROM days WHERE is_new_run
UNION ALL
SELECT d.account_id, d.snapshot_date, false, b.capture_id, b.is_new_run
FROM days d ASOF JOIN days b ON b.account_id = d.account_id AND d.snapshot_date > b.snapshot_date
WHERE d.is_new_run
