-- uses: latest_captures
WITH songs AS (
    SELECT DISTINCT account_id, sid, name, available, nullif(lower(trim(name, ' ')), '') AS title
    FROM song_snapshots JOIN latest_captures USING (capture_id)
), unplayable AS (
    FROM songs WHERE NOT available
), offers AS (
    SELECT title, sid, count(*) AS n_accounts FROM songs WHERE available GROUP BY ALL
), best AS (
    SELECT u.account_id, u.sid, o.sid AS substitute_sid, n_accounts
    FROM unplayable u JOIN offers o USING (title)
    WHERE NOT EXISTS (FROM unplayable b WHERE b.account_id = u.account_id AND b.sid = o.sid)
    QUALIFY row_number() OVER (PARTITION BY u.account_id, u.sid ORDER BY n_accounts DESC, o.sid) = 1
)
SELECT account_id, sid, name, substitute_sid, coalesce(n_accounts, 0) AS n_accounts
FROM unplayable LEFT JOIN best USING (account_id, sid)
