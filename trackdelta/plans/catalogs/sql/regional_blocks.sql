-- uses: latest_captures
WITH held AS (
    SELECT DISTINCT account_id, sid, available, coalesce(zones.name, 'UTC') AS time_zone
    FROM latest_captures JOIN song_snapshots USING (capture_id) LEFT JOIN accounts USING (account_id)
    LEFT JOIN pg_timezone_names() zones ON zones.name = accounts.time_zone
)
SELECT sid, time_zone, n_accounts, playable_elsewhere,
       CASE WHEN n_accounts = 1 THEN 'single'
            WHEN pow(1 - playable_elsewhere / holders, n_accounts) <= 0.05 THEN 'strong'
            ELSE 'weak' END AS evidence
FROM (SELECT sid, time_zone, count(*) AS n_accounts FROM held GROUP BY ALL HAVING NOT bool_or(available))
JOIN (SELECT sid, count(*) FILTER (available) AS playable_elsewhere, count(*) AS holders FROM held GROUP BY ALL)
USING (sid)
WHERE playable_elsewhere > 0
