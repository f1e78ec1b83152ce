SELECT account_id, date_trunc('week', change_date)::DATE AS week_start, pid, sid,
       last(l.change_type ORDER BY change_date) AS change_type, max(change_date) AS last_date, count(*) AS n_changes
FROM membership_log l
WHERE l.change_type IN ('ADD', 'DEL')
GROUP BY ALL
HAVING first(l.change_type ORDER BY change_date) = last(l.change_type ORDER BY change_date)
