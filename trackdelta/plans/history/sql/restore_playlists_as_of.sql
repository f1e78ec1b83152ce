-- uses: logged_moves
WITH last_rows AS (
    FROM playlist_log WHERE change_date <= DATE '2024-02-15'
    QUALIFY change_date = max(change_date) OVER (PARTITION BY account_id, pid)
), contents AS (
    SELECT account_id, pid, list(sid ORDER BY sid) AS held
    FROM logged_moves
    WHERE change_type = 'ADD' AND change_date <= DATE '2024-02-15'
      AND (superseded_on IS NULL OR superseded_on > DATE '2024-02-15')
    GROUP BY ALL
)
SELECT account_id, pid, new_name AS name, change_date AS last_changed, coalesce(len(held), 0)::INT AS n_songs,
       coalesce(held, []) AS sids
FROM last_rows LEFT JOIN contents USING (account_id, pid)
WHERE change_type <> 'DEL'
