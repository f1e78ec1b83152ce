WITH uncatalogued AS (
    SELECT 'playlist_catalog' AS catalog, account_id, pid AS id, change_date, old_name, new_name
    FROM playlist_log ANTI JOIN playlist_catalog USING (account_id, pid)
    UNION ALL
    SELECT 'song_catalog', account_id, sid, change_date, old_name, new_name
    FROM (FROM song_log UNION ALL BY NAME FROM membership_log) ANTI JOIN song_catalog USING (account_id, sid)
)
SELECT catalog, account_id, id, count(*) AS n_log_rows, max(change_date) AS last_logged,
       arg_max(coalesce(nullif(new_name, ''), nullif(old_name, '')), change_date) AS last_name
FROM uncatalogued GROUP BY ALL
