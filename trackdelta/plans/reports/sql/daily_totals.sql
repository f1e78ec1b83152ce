-- uses: report_order
SELECT account_id, change_date, count(*) FILTER (change_type = 'ADD') AS playlists_added,
       count(*) FILTER (change_type = 'DEL') AS playlists_deleted,
       sum(songs_added)::BIGINT AS songs_added, sum(songs_deleted)::BIGINT AS songs_deleted
FROM report_order
GROUP BY ALL
