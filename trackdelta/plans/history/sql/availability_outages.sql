SELECT t.account_id, t.sid, t.change_date AS started_on, e.change_date AS ended_on,
       CASE WHEN e.change_date IS NULL THEN 'open' WHEN e.change_type = 'DEL' THEN 'removed' ELSE 'restored' END
           AS outcome,
       (coalesce(e.change_date, (SELECT max(change_date) FROM song_log)) - t.change_date)::INT AS days_out
FROM (FROM song_log WHERE change_type = 'CHG' AND old_available AND NOT new_available) t
ASOF LEFT JOIN (FROM song_log WHERE change_type = 'DEL' OR new_available) e
    ON e.account_id = t.account_id AND e.sid = t.sid AND t.change_date < e.change_date
