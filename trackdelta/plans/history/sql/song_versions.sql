-- uses: snapshot_days
WITH days AS (
    SELECT *, row_number() OVER account AS day_no, lead(snapshot_date) OVER account AS next_date
    FROM snapshot_days WINDOW account AS (PARTITION BY account_id ORDER BY snapshot_date)
), runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY account_id, sid, name, available ORDER BY day_no) AS run
    FROM days JOIN (SELECT DISTINCT * FROM song_snapshots) USING (capture_id)
)
SELECT account_id, sid, row_number() OVER (PARTITION BY account_id, sid ORDER BY min(day_no))::INT AS version,
       name, available, min(snapshot_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_to
FROM runs
GROUP BY account_id, sid, name, available, run
