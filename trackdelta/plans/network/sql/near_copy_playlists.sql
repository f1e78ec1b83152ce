-- uses: current_edges
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY pid) AS size FROM current_edges)
SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS shared_songs, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.sid = b.sid AND a.pid < b.pid
GROUP BY a.pid, b.pid, a.size, b.size
HAVING similarity >= 0.8
