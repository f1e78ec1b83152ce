-- uses: local_runs, misaligned_payloads, extract_playlists, extract_memberships, capture_gaps
WITH bad_keys AS (
    SELECT capture_id FROM extract_playlists GROUP BY capture_id, pid HAVING pid IS NULL OR count(*) > 1
    UNION
    SELECT capture_id FROM extract_memberships GROUP BY capture_id, pid, sid
    HAVING pid IS NULL OR sid IS NULL OR count(*) > 1
    UNION
    SELECT capture_id
    FROM (SELECT capture_id, unnest(songs).id AS sid FROM payloads WHERE kind = 'songs' AND verdict = 'valid')
    WHERE sid IS NULL
)
SELECT capture_id, account_id, local_start::DATE AS snapshot_date,
       CASE WHEN capture_id IN (SELECT capture_id FROM captures) THEN 'logged'
            WHEN exit_code IS DISTINCT FROM 0 THEN 'unfinished'
            WHEN local_start::DATE < (SELECT max(c.snapshot_date) FROM captures c WHERE c.account_id = r.account_id)
                THEN 'late'
            WHEN capture_id IN (SELECT capture_id FROM misaligned_payloads WHERE fatal) THEN 'short_privileges'
            WHEN capture_id IN (SELECT capture_id FROM bad_keys) THEN 'bad_key'
            WHEN capture_id IN (SELECT capture_id FROM capture_gaps) THEN 'incomplete'
            ELSE 'accepted' END AS status
FROM local_runs r
