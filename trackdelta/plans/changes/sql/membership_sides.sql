-- uses: snapshot_days
SELECT account_id, snapshot_date AS change_date, true AS is_new, sid, pid
FROM snapshot_days d JOIN membership_snapshots m ON m.capture_id = d.capture_id
UNION
SELECT account_id, snapshot_date, false, sid, pid
FROM snapshot_days d JOIN membership_snapshots m ON m.capture_id = d.baseline_capture_id
