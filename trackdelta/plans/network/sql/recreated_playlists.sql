WITH songs AS (
    SELECT account_id, change_date, pid, change_type, sid,
           count(*) OVER (PARTITION BY account_id, change_date, pid) AS size
    FROM playlist_log JOIN membership_log USING (account_id, change_date, pid, change_type)
)
SELECT account_id, o.pid AS old_pid, o.change_date AS deleted_on, n.pid AS new_pid, n.change_date AS added_on,
       count(*) AS shared_songs, count(*) / (o.size + n.size - count(*)) AS similarity
FROM songs o JOIN songs n USING (account_id, sid)
WHERE o.change_type = 'DEL' AND n.change_type = 'ADD' AND o.pid <> n.pid
  AND n.change_date - o.change_date BETWEEN 0 AND 7
GROUP BY account_id, o.pid, o.change_date, n.pid, n.change_date, o.size, n.size
HAVING similarity >= 0.8
