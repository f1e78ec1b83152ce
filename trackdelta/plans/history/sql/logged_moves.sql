SELECT *, lag(change_type) OVER membership AS previous_type, lead(change_date) OVER membership AS superseded_on
FROM membership_log
WHERE change_type IN ('ADD', 'DEL')
WINDOW membership AS (PARTITION BY account_id, pid, sid ORDER BY change_date)
