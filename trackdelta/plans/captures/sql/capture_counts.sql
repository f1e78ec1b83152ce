WITH days AS (
    SELECT account_id, snapshot_date, count(*) AS n, max(capture_id) AS capture_id FROM captures GROUP BY ALL
), calendar AS (
    SELECT account_id, unnest((SELECT generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)
                               FROM captures))::DATE AS snapshot_date
    FROM accounts
)
SELECT c.account_id, c.snapshot_date, coalesce(d.n, 0) AS n_captures, d.n IS NOT NULL AS already_captured,
       d.capture_id, b.snapshot_date AS baseline_date, b.capture_id AS baseline_capture_id
FROM calendar c
LEFT JOIN days d ON d.account_id = c.account_id AND d.snapshot_date = c.snapshot_date
ASOF LEFT JOIN days b ON b.account_id = c.account_id AND c.snapshot_date > b.snapshot_date
