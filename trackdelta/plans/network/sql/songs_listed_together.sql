-- uses: current_edges
SELECT a.sid, row_number() OVER (PARTITION BY a.sid ORDER BY count(*) DESC, b.sid)::INT AS place, b.sid AS other_sid,
       count(*) AS shared_playlists, count(*) / n_playlists AS confidence
FROM (SELECT *, count(*) OVER (PARTITION BY sid) AS n_playlists FROM current_edges) a
JOIN current_edges b ON b.pid = a.pid AND b.sid <> a.sid
GROUP BY a.sid, b.sid, n_playlists
HAVING count(*) >= 2
QUALIFY place <= 5
