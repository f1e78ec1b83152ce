-- uses: local_runs
SELECT capture_id, account_id, local_start::DATE AS snapshot_date, strftime(local_start, '%H:%M:%S') AS local_time,
       started_at AS captured_at
FROM local_runs ANTI JOIN captures USING (capture_id)
WHERE exit_code = 0
