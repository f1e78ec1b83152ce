-- uses: extract_memberships
SELECT capture_id, seq, pid, batch_no::INT AS batch_no, count(*)::INT AS n_ids,
       string_agg(sid::VARCHAR, ',' ORDER BY position) AS ids
FROM (SELECT *, (row_number() OVER (PARTITION BY capture_id, seq ORDER BY position) - 1) // 500 AS batch_no
      FROM extract_memberships WHERE NOT is_inline AND sid IS NOT NULL)
GROUP BY capture_id, seq, pid, batch_no
