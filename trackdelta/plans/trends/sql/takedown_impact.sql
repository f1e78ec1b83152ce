-- uses: logged_moves
WITH impact AS (
    SELECT t.change_date, t.sid, count(DISTINCT t.account_id) AS n_accounts, count(DISTINCT pid) AS n_playlists
    FROM (FROM song_log WHERE change_type = 'CHG' AND old_available AND NOT new_available) t
    LEFT JOIN (FROM logged_moves WHERE change_type = 'ADD') h
        ON h.account_id = t.account_id AND h.sid = t.sid AND h.change_date <= t.change_date
       AND coalesce(h.superseded_on, DATE 'infinity') > t.change_date
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY change_date ORDER BY n_accounts DESC, n_playlists DESC, sid)::INT AS day_rank
FROM impact
