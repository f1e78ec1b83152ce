-- uses: log_captures
SELECT capture_id, account_id, snapshot_date, captured_at FROM captures
UNION ALL
SELECT capture_id, account_id, snapshot_date, captured_at FROM log_captures
