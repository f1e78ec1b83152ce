-- uses: snapshot_days
WITH spans AS (
    SELECT account_id, max(snapshot_date) AS change_date, min(snapshot_date) AS baseline_date,
           arg_max(capture_id, snapshot_date) AS new_id, arg_min(capture_id, snapshot_date) AS old_id
    FROM snapshot_days GROUP BY account_id HAVING count(*) > 1
), old_lists AS (
    SELECT DISTINCT account_id, pid, name FROM spans JOIN playlist_snapshots ON capture_id = old_id
), new_lists AS (
    SELECT DISTINCT account_id, pid, name FROM spans JOIN playlist_snapshots ON capture_id = new_id
), edited AS (
    SELECT DISTINCT account_id, o.sid, true AS is_edited
    FROM spans JOIN song_snapshots o ON o.capture_id = old_id
    JOIN song_snapshots n ON n.capture_id = new_id AND n.sid = o.sid
    WHERE o.name IS DISTINCT FROM n.name OR o.available <> n.available
), activity AS (
    SELECT account_id, pid, count(*) FILTER (NOT in_old) AS gained, count(*) FILTER (NOT in_new) AS lost,
           bool_or(in_new AND is_edited) AS touched
    FROM (SELECT account_id, pid, sid, bool_or(capture_id = old_id) AS in_old, bool_or(capture_id = new_id) AS in_new
          FROM (SELECT *, unnest([old_id, new_id]) AS capture_id FROM spans)
          JOIN membership_snapshots USING (capture_id) GROUP BY ALL)
    LEFT JOIN edited USING (account_id, sid)
    GROUP BY ALL
), compared AS (
    SELECT account_id, CASE WHEN o.pid IS NULL THEN 'ADD' WHEN n.pid IS NULL THEN 'DEL' ELSE 'CHG' END AS change_type,
           pid, if(o.pid IS NULL, n.name, o.name) AS old_name, if(n.pid IS NULL, o.name, n.name) AS new_name
    FROM old_lists o FULL JOIN new_lists n USING (account_id, pid)
)
SELECT account_id, change_date, change_type, pid, old_name, new_name,
       if(change_type = 'DEL', 0, coalesce(gained, 0)) AS songs_added,
       if(change_type = 'ADD', 0, coalesce(lost, 0)) AS songs_deleted, baseline_date
FROM compared LEFT JOIN activity USING (account_id, pid) JOIN spans USING (account_id)
WHERE change_type <> 'CHG' OR old_name IS DISTINCT FROM new_name OR gained + lost > 0 OR touched
