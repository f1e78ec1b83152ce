SELECT account_id, unnest((SELECT generate_series(min(change_date), max(change_date), INTERVAL 1 DAY)
                           FROM playlist_log))::DATE AS change_date
FROM accounts
