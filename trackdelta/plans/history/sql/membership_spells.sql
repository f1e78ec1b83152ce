-- uses: logged_moves
SELECT a.account_id, a.pid, a.sid,
       row_number() OVER (PARTITION BY a.account_id, a.pid, a.sid ORDER BY a.change_date)::INT AS spell_no,
       a.change_date AS added_on, d.change_date AS removed_on,
       (coalesce(d.change_date, (SELECT max(change_date) FROM membership_log)) - a.change_date)::INT AS days_in
FROM (FROM logged_moves WHERE change_type = 'ADD' AND previous_type IS DISTINCT FROM 'ADD') a
ASOF LEFT JOIN (FROM logged_moves WHERE change_type = 'DEL') d
    ON d.account_id = a.account_id AND d.pid = a.pid AND d.sid = a.sid AND a.change_date < d.change_date
