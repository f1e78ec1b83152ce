-- uses: snapshot_days
WITH counted AS (
    SELECT account_id, snapshot_date, baseline_date, pid, count(sid) AS n_songs,
           count(sid) FILTER (available) AS n_playable, count(sid) FILTER (NOT available) AS n_unplayable,
           count(sid) FILTER (available IS NULL) AS n_unknown
    FROM snapshot_days
    JOIN (SELECT DISTINCT capture_id, pid FROM playlist_snapshots) USING (capture_id)
    LEFT JOIN (SELECT DISTINCT * FROM membership_snapshots) USING (capture_id, pid)
    LEFT JOIN (SELECT DISTINCT * FROM song_snapshots) USING (capture_id, sid)
    GROUP BY ALL
)
SELECT c.* EXCLUDE (baseline_date), c.n_playable / nullif(c.n_playable + c.n_unplayable, 0) AS playable_share,
       c.n_unplayable - b.n_unplayable AS unplayable_change
FROM counted c
LEFT JOIN counted b ON b.account_id = c.account_id AND b.pid = c.pid AND b.snapshot_date = c.baseline_date
