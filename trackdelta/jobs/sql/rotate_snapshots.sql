-- uses: snapshot_days
SELECT account_id, if(recency = 1, 'current', 'baseline') AS slot, capture_id, snapshot_date,
       (SELECT count(DISTINCT pid) FROM playlist_snapshots t WHERE t.capture_id = d.capture_id) AS n_playlists,
       (SELECT count(DISTINCT sid) FROM song_snapshots t WHERE t.capture_id = d.capture_id) AS n_songs,
       (SELECT count(DISTINCT (pid, sid)) FROM membership_snapshots t WHERE t.capture_id = d.capture_id)
           AS n_memberships
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC) AS recency FROM snapshot_days) d
WHERE recency <= 2
