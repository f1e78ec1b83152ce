-- uses: daily_totals
SELECT account_id, change_date, strftime(change_date, '%Y年%-m月%-d日') AS heading,
       concat('歌单+', playlists_added, '-', playlists_deleted, '/歌曲+', songs_added, '-', songs_deleted) AS summary
FROM daily_totals
