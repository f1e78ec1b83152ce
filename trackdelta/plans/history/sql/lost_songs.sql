-- uses: latest_captures, song_diff
WITH held AS (
    SELECT DISTINCT account_id, sid, s.name, pid, subscribed IS TRUE AS subscribed
    FROM latest_captures JOIN song_snapshots s USING (capture_id)
    JOIN membership_snapshots USING (capture_id, sid) JOIN playlist_snapshots USING (capture_id, pid)
    WHERE NOT available
), takedowns AS (
    SELECT account_id, sid, change_date AS lost_on, old_name AS name_before
    FROM (SELECT *, 0 AS precedence FROM song_log UNION ALL BY NAME SELECT *, 1 AS precedence FROM song_diff)
    WHERE change_type = 'CHG' AND old_available AND NOT new_available
    QUALIFY row_number() OVER (PARTITION BY account_id, sid ORDER BY change_date DESC, precedence DESC) = 1
)
SELECT account_id, sid, name, count(*) FILTER (NOT subscribed) AS n_own_playlists,
       count(*) FILTER (subscribed) AS n_subscribed_playlists, lost_on, name_before
FROM held LEFT JOIN takedowns USING (account_id, sid)
GROUP BY ALL
