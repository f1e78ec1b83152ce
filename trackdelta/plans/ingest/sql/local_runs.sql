SELECT DISTINCT capture_id, account_id, started_at, exit_code,
       timezone(coalesce(zones.name, 'UTC'), started_at) AS local_start
FROM fetch_runs
LEFT JOIN accounts USING (account_id)
LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
