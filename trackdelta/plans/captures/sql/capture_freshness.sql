-- uses: snapshot_days
SELECT account_id,
       (SELECT count(*) FROM snapshot_days d WHERE d.account_id = a.account_id) AS n_days,
       (SELECT count(*) - count(DISTINCT snapshot_date) FROM captures c WHERE c.account_id = a.account_id) AS n_reruns,
       (SELECT count(DISTINCT c.capture_id) FROM captures c JOIN captures later USING (account_id)
        WHERE c.account_id = a.account_id AND later.snapshot_date > c.snapshot_date AND later.logged_at < c.logged_at)
           AS n_late,
       (SELECT max(snapshot_date - baseline_date - 1) FROM snapshot_days d WHERE d.account_id = a.account_id)::INT
           AS longest_gap,
       last_date, ((SELECT max(snapshot_date) FROM captures) - last_date)::INT AS days_behind
FROM accounts a
LEFT JOIN (SELECT account_id, max(snapshot_date) AS last_date FROM captures GROUP BY ALL) USING (account_id)
