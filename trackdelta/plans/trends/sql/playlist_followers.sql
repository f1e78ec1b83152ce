-- uses: playlist_report
WITH events AS (
    FROM playlist_report WHERE subscribed AND change_type IN ('ADD', 'DEL')
), turns AS (
    SELECT e.* FROM events e
    ASOF LEFT JOIN events p ON p.account_id = e.account_id AND p.pid = e.pid AND e.change_date > p.change_date
    WHERE e.change_type <> coalesce(p.change_type, 'DEL')
)
SELECT pid, change_date, count(*) FILTER (change_type = 'ADD') AS gained, count(*) FILTER (change_type = 'DEL') AS lost,
       (SELECT sum(if(u.change_type = 'ADD', 1, -1)) FROM turns u
        WHERE u.pid = t.pid AND u.change_date <= t.change_date)::BIGINT AS followers
FROM turns t GROUP BY pid, change_date
