WITH daily AS (
    SELECT account_id, change_date, sum(l.songs_added)::BIGINT AS songs_added,
           sum(l.songs_deleted)::BIGINT AS songs_deleted, sum(l.songs_added + l.songs_deleted) AS volume,
           first(pid ORDER BY l.songs_added + l.songs_deleted DESC, pid) AS top_pid
    FROM playlist_log l GROUP BY ALL
), judged AS (
    SELECT *, (SELECT coalesce(sum(p.volume), 0) FROM daily p
               WHERE p.account_id = d.account_id AND d.change_date - p.change_date BETWEEN 1 AND 14) AS recent
    FROM daily d
    QUALIFY change_date - min(change_date) OVER (PARTITION BY account_id) >= 15
)
SELECT account_id, change_date, songs_added, songs_deleted, recent / 14 AS usual_volume, top_pid
FROM judged
WHERE volume >= 10 AND 14 * volume > 5 * recent
