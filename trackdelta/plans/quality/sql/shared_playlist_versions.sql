-- uses: snapshot_days
WITH copies AS (
    SELECT snapshot_date, pid, account_id,
           coalesce(list(DISTINCT sid ORDER BY sid) FILTER (sid IS NOT NULL), []) AS sids
    FROM snapshot_days JOIN playlist_snapshots USING (capture_id) LEFT JOIN membership_snapshots USING (capture_id, pid)
    GROUP BY ALL
), versions AS (
    SELECT snapshot_date, pid, sids, count(*) AS n FROM copies GROUP BY ALL
)
SELECT snapshot_date, pid, sum(n)::BIGINT AS n_accounts, count(*) AS n_versions, max(n) AS majority_accounts,
       len(list_distinct(flatten(list(sids)))) AS songs_in_any,
       len(list_reduce(list(sids), lambda a, b: list_intersect(a, b))) AS songs_in_all
FROM versions
GROUP BY snapshot_date, pid
HAVING n_accounts > 1
