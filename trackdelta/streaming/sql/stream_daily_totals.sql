-- uses: report_order
SELECT change_date, subscribed, count(*) FILTER (change_type = 'ADD') AS playlists_added,
       count(*) FILTER (change_type = 'DEL') AS playlists_deleted,
       count(*) FILTER (change_type = 'CHG') AS playlists_changed,
       sum(songs_added)::BIGINT AS songs_added, sum(songs_deleted)::BIGINT AS songs_deleted
FROM report_order
GROUP BY ALL
