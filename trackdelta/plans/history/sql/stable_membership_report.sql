SELECT m.*, s.change_date AS state_date, coalesce(nullif(s.new_name, ''), s.old_name) AS name_then,
       coalesce(s.new_available, s.old_available) AS available_then, c.name AS name_now, c.available AS available_now,
       s.sid IS NOT NULL AND c.sid IS NOT NULL
           AND (name_then IS DISTINCT FROM name_now OR available_then IS DISTINCT FROM available_now) AS drifted
FROM membership_log m
ASOF LEFT JOIN song_log s ON s.account_id = m.account_id AND s.sid = m.sid AND m.change_date >= s.change_date
LEFT JOIN song_catalog c ON c.account_id = m.account_id AND c.sid = m.sid
