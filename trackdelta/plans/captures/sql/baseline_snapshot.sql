-- uses: snapshot_days, snapshot_rows
SELECT table_name, account_id, snapshot_date, baseline_date, r.capture_id,
       pid, sid, name, subscribed, track_count, cover_url, available
FROM snapshot_days d JOIN snapshot_rows r ON r.capture_id = d.baseline_capture_id
