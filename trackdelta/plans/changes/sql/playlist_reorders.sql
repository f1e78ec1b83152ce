-- uses: local_runs, payloads, extract_memberships
WITH details AS (
    SELECT account_id, local_start::DATE AS change_date, pid, capture_id, seq
    FROM payloads JOIN local_runs USING (capture_id)
    WHERE exit_code = 0 AND kind = 'detail' AND verdict = 'valid' AND pid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, change_date, pid ORDER BY capture_id DESC, seq DESC) = 1
), days AS (
    SELECT *, lag(change_date) OVER (PARTITION BY account_id, pid ORDER BY change_date) AS previous_date FROM details
), places AS (
    SELECT account_id, change_date, previous_date, pid, sid, min(position) AS place
    FROM days JOIN extract_memberships USING (capture_id, seq, pid) GROUP BY ALL
), kept AS (
    SELECT account_id, n.change_date, pid, n.previous_date,
           lag(sid) OVER (PARTITION BY account_id, n.change_date, pid ORDER BY o.place) IS DISTINCT FROM
           lag(sid) OVER (PARTITION BY account_id, n.change_date, pid ORDER BY n.place) AS displaced
    FROM places n JOIN places o USING (account_id, pid, sid)
    WHERE o.change_date = n.previous_date
)
SELECT account_id, change_date, pid, previous_date, count(*)::INT AS songs_kept,
       count(*) FILTER (displaced)::INT AS songs_displaced
FROM kept GROUP BY ALL HAVING songs_displaced > 0
