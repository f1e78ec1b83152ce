-- uses: loaded_sides, extract_songs
WITH songs AS (
    FROM loaded_sides JOIN (SELECT capture_id, false AS is_new_run, sid, name, available FROM song_snapshots
                            UNION SELECT capture_id, true, sid, name, available FROM extract_songs)
    USING (capture_id, is_new_run)
)
SELECT account_id, change_date,
       CASE WHEN o.sid IS NULL THEN 'ADD' WHEN n.sid IS NULL THEN 'DEL' ELSE 'CHG' END AS change_type, sid,
       o.available AS old_available, n.available AS new_available,
       if(o.sid IS NULL, n.name, o.name) AS old_name, if(n.sid IS NULL, o.name, n.name) AS new_name
FROM (FROM songs WHERE NOT is_new) o FULL JOIN (FROM songs WHERE is_new) n USING (account_id, change_date, sid)
WHERE o.available IS DISTINCT FROM n.available OR o.name IS DISTINCT FROM n.name
