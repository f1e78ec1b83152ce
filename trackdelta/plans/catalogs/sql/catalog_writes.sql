-- uses: snapshot_days
SELECT account_id, source_capture_id, row_number() OVER (ORDER BY snapshot_date, capture_id, turn) AS step
FROM (SELECT account_id, snapshot_date, c.capture_id, unnest([1, 2]) AS turn,
             unnest([baseline_capture_id, c.capture_id]) AS source_capture_id
      FROM captures c JOIN snapshot_days USING (account_id, snapshot_date))
