-- uses: playlist_report
SELECT week_start, zone AS time_zone, subscribed, count(*) FILTER (change_type = 'ADD') AS playlists_added,
       count(*) FILTER (change_type = 'DEL') AS playlists_deleted,
       count(*) FILTER (change_type = 'CHG' AND old_name IS DISTINCT FROM new_name) AS playlists_renamed,
       sum(songs_added)::BIGINT AS songs_added, sum(songs_deleted)::BIGINT AS songs_deleted,
       count(DISTINCT account_id) AS n_accounts
FROM (SELECT *, date_trunc('week', change_date)::DATE AS week_start, coalesce(time_zone, 'UTC') AS zone
      FROM playlist_report LEFT JOIN accounts USING (account_id))
GROUP BY CUBE (week_start, zone, subscribed)
HAVING count(*) > 0
