SELECT capture_id, account_id, exit_code, count(DISTINCT seq) AS n_responses,
       count(DISTINCT seq) FILTER (landed_at > finished_at + INTERVAL 60 SECOND) AS n_late,
       if(finished_at IS NULL, NULL, greatest(finished_at, max(landed_at))) AS ready_at
FROM fetch_runs LEFT JOIN responses USING (capture_id)
GROUP BY capture_id, account_id, exit_code, finished_at
