-- uses: loaded_sides, loaded_song_changes, extract_playlists, extract_memberships
WITH playlists AS (
    FROM loaded_sides JOIN (SELECT capture_id, false AS is_new_run, pid, name FROM playlist_snapshots
                            UNION SELECT capture_id, true, pid, name FROM extract_playlists)
    USING (capture_id, is_new_run)
), members AS (
    FROM loaded_sides JOIN (SELECT capture_id, false AS is_new_run, pid, sid FROM membership_snapshots
                            UNION SELECT capture_id, true, pid, sid FROM extract_memberships)
    USING (capture_id, is_new_run)
), activity AS (
    SELECT account_id, change_date, pid, count(*) FILTER (NOT in_old) AS gained, count(*) FILTER (NOT in_new) AS lost,
           bool_or(in_new AND change_type = 'CHG') AS touched
    FROM (SELECT account_id, change_date, pid, sid, bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new
          FROM members GROUP BY ALL)
    LEFT JOIN loaded_song_changes USING (account_id, change_date, sid)
    GROUP BY ALL
), compared AS (
    SELECT account_id, change_date,
           CASE WHEN o.pid IS NULL THEN 'ADD' WHEN n.pid IS NULL THEN 'DEL' ELSE 'CHG' END AS change_type, pid,
           if(o.pid IS NULL, n.name, o.name) AS old_name, if(n.pid IS NULL, o.name, n.name) AS new_name
    FROM (FROM playlists WHERE NOT is_new) o
    FULL JOIN (FROM playlists WHERE is_new) n USING (account_id, change_date, pid)
)
SELECT compared.*, if(change_type = 'DEL', 0, coalesce(gained, 0)) AS songs_added,
       if(change_type = 'ADD', 0, coalesce(lost, 0)) AS songs_deleted, capture_id
FROM compared
LEFT JOIN activity USING (account_id, change_date, pid)
JOIN (FROM loaded_sides WHERE is_new) USING (account_id, change_date)
WHERE change_type <> 'CHG' OR old_name IS DISTINCT FROM new_name OR gained + lost > 0 OR touched
