-- uses: snapshot_days
SELECT account_id, snapshot_date AS change_date, true AS is_new, p.* EXCLUDE (capture_id)
FROM snapshot_days d JOIN playlist_snapshots p ON p.capture_id = d.capture_id
UNION
SELECT account_id, snapshot_date, false, p.* EXCLUDE (capture_id)
FROM snapshot_days d JOIN playlist_snapshots p ON p.capture_id = d.baseline_capture_id
