-- uses: capture_admission
SELECT capture_id, account_id, snapshot_date, false AS is_new_run FROM captures
UNION ALL
SELECT capture_id, account_id, snapshot_date, true FROM capture_admission WHERE status = 'accepted'
