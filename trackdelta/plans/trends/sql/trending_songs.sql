WITH gains AS (
    SELECT date_trunc('week', change_date)::DATE AS week_start, sid,
           count(DISTINCT account_id) AS n_accounts, count(DISTINCT pid) AS n_playlists
    FROM (FROM membership_log WHERE change_type = 'ADD')
    ANTI JOIN (FROM playlist_log WHERE change_type = 'ADD') USING (account_id, change_date, pid)
    GROUP BY ALL
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_accounts DESC, n_playlists DESC, sid)::INT AS place
    FROM gains QUALIFY place <= 20
)
SELECT c.week_start, c.place, c.sid, c.n_accounts, c.n_playlists, p.place AS previous_place
FROM chart c LEFT JOIN chart p ON p.sid = c.sid AND p.week_start = c.week_start - 7
