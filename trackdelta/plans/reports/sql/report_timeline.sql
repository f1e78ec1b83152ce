-- uses: account_days, daily_totals, day_banner
SELECT account_id, change_date, ((SELECT max(change_date) FROM playlist_log) - change_date)::INT AS days_back,
       coalesce(playlists_added, 0) AS playlists_added, coalesce(playlists_deleted, 0) AS playlists_deleted,
       coalesce(songs_added, 0) AS songs_added, coalesce(songs_deleted, 0) AS songs_deleted,
       strftime(change_date, '%Y年%-m月%-d日') AS heading, coalesce(summary, '歌单+0-0/歌曲+0-0') AS summary
FROM account_days
LEFT JOIN daily_totals USING (account_id, change_date)
LEFT JOIN day_banner USING (account_id, change_date)
