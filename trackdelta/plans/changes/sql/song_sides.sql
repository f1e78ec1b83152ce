-- uses: snapshot_days
SELECT account_id, snapshot_date AS change_date, true AS is_new, sid, name, available
FROM snapshot_days d JOIN song_snapshots s ON s.capture_id = d.capture_id
UNION
SELECT account_id, snapshot_date, false, sid, name, available
FROM snapshot_days d JOIN song_snapshots s ON s.capture_id = d.baseline_capture_id
