WITH days AS (SELECT account_id, snapshot_date, max(capture_id) AS capture_id FROM captures GROUP BY ALL)
SELECT d.*, b.snapshot_date AS baseline_date, b.capture_id AS baseline_capture_id
FROM days d ASOF LEFT JOIN days b ON d.account_id = b.account_id AND d.snapshot_date > b.snapshot_date
