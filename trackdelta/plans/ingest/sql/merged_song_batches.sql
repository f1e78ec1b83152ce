-- uses: extract_memberships
WITH wanted AS (
    SELECT capture_id, sid FROM extract_memberships WHERE sid IS NOT NULL
    EXCEPT SELECT capture_id, sid FROM extract_memberships WHERE is_inline
)
SELECT capture_id, batch_no::INT AS batch_no, count(*)::INT AS n_ids, string_agg(sid::VARCHAR, ',' ORDER BY sid) AS ids
FROM (SELECT *, (row_number() OVER (PARTITION BY capture_id ORDER BY sid) - 1) // 500 AS batch_no FROM wanted)
GROUP BY capture_id, batch_no
