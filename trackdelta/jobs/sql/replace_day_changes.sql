-- uses: stacked_changes, playlist_sides, song_sides, membership_sides
WITH first_runs AS (
    SELECT account_id, snapshot_date AS change_date, min(capture_id) AS capture_id
    FROM captures GROUP BY ALL HAVING count(*) > 1
), songs AS (
    SELECT account_id, change_date, sid, o.sid IS NOT NULL AND n.sid IS NOT NULL AS edited
    FROM (FROM song_sides SEMI JOIN first_runs USING (account_id, change_date) WHERE NOT is_new) o
    FULL JOIN (SELECT DISTINCT * FROM first_runs JOIN song_snapshots USING (capture_id)) n
        USING (account_id, change_date, sid)
    WHERE o.available IS DISTINCT FROM n.available OR o.name IS DISTINCT FROM n.name
), members AS (
    SELECT account_id, change_date, pid, sid, o.sid IS NULL OR n.sid IS NULL AS moved
    FROM (FROM membership_sides SEMI JOIN first_runs USING (account_id, change_date) WHERE NOT is_new) o
    FULL JOIN (SELECT DISTINCT * FROM first_runs JOIN membership_snapshots USING (capture_id)) n
        USING (account_id, change_date, pid, sid)
), playlists AS (
    SELECT account_id, change_date, pid
    FROM (FROM playlist_sides SEMI JOIN first_runs USING (account_id, change_date) WHERE NOT is_new) o
    FULL JOIN (SELECT DISTINCT * FROM first_runs JOIN playlist_snapshots USING (capture_id)) n
        USING (account_id, change_date, pid)
    WHERE o.pid IS NULL OR n.pid IS NULL OR o.name IS DISTINCT FROM n.name
       OR (account_id, change_date, pid) IN (SELECT (account_id, change_date, pid)
                                             FROM members LEFT JOIN songs USING (account_id, change_date, sid)
                                             WHERE moved OR edited)
), logged AS (
    SELECT account_id, change_date, log_name, pid, sid, bool_or(early) AS early, bool_or(NOT early) AS finally
    FROM (SELECT account_id, change_date, 'playlist' AS log_name, pid, NULL AS sid, true AS early FROM playlists
          UNION ALL SELECT account_id, change_date, 'song', NULL, sid, true FROM songs
          UNION ALL SELECT account_id, change_date, 'membership', pid, sid, true FROM members WHERE moved
          UNION ALL SELECT account_id, change_date, log_name, pid, sid, false FROM stacked_changes)
    GROUP BY ALL
)
SELECT account_id, change_date, log_name, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (finally) AS rows_after,
       count(*) FILTER (early AND NOT finally) AS rows_undone
FROM (SELECT *, unnest(['playlist', 'song', 'membership']) AS log_name FROM first_runs)
LEFT JOIN logged USING (account_id, change_date, log_name)
GROUP BY ALL
