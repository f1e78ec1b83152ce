-- uses: logged_moves
WITH emptied AS (
    SELECT *, (SELECT min(n.change_date) FROM logged_moves n
               WHERE n.account_id = d.account_id AND n.pid = d.pid AND n.change_date > d.change_date) AS next_date
    FROM logged_moves d
    WHERE change_type = 'DEL' AND NOT EXISTS (
        FROM logged_moves h
        WHERE h.account_id = d.account_id AND h.pid = d.pid AND h.change_type = 'ADD' AND h.change_date <= d.change_date
          AND (h.superseded_on IS NULL OR h.superseded_on > d.change_date))
)
SELECT e.account_id, e.pid, e.change_date, count(*) AS songs_lost, next_date, count(b.sid) AS songs_back,
       2 * count(b.sid) > count(*) AS suspect
FROM emptied e
LEFT JOIN logged_moves b
    ON b.account_id = e.account_id AND b.pid = e.pid AND b.sid = e.sid AND b.change_date = next_date
   AND b.change_type = 'ADD'
GROUP BY ALL
