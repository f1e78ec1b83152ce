WITH all_rows AS (
    SELECT 'playlist_snapshots' AS table_name, capture_id, pid, NULL::BIGINT AS sid,
           [if(name IS NULL, 'null_name', NULL), if(subscribed IS NULL, 'null_subscribed', NULL),
            if(track_count IS NULL, 'null_track_count', NULL)] AS broken
    FROM playlist_snapshots
    UNION ALL
    SELECT 'song_snapshots', capture_id, NULL, sid, [if(name IS NULL, 'null_name', NULL)] FROM song_snapshots
    UNION ALL
    SELECT 'membership_snapshots', capture_id, pid, sid,
           [if(EXISTS (FROM song_snapshots s WHERE s.capture_id = m.capture_id AND s.sid = m.sid),
               NULL, 'unknown_song'),
            if(EXISTS (FROM playlist_snapshots p WHERE p.capture_id = m.capture_id AND p.pid = m.pid),
               NULL, 'unknown_playlist')]
    FROM membership_snapshots m
)
SELECT table_name, rule, capture_id, pid, sid, count(*) AS n_rows
FROM (SELECT *, unnest(broken) AS rule FROM all_rows) WHERE rule IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_key', capture_id, pid, sid, count(*) FROM all_rows GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'unlogged_capture', capture_id, NULL, NULL, count(*)
FROM all_rows ANTI JOIN captures USING (capture_id) GROUP BY ALL
