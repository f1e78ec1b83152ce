-- uses: payloads
WITH details AS (SELECT * FROM payloads WHERE kind = 'detail' AND verdict = 'valid')
SELECT capture_id, seq, (generate_subscripts(songs, 1) - 1)::INT AS position, pid, unnest(songs).id AS sid,
       true AS is_inline
FROM details
UNION ALL
SELECT capture_id, seq, (len(songs) + generate_subscripts(overflow, 1) - 1)::INT, pid, unnest(overflow), false
FROM details
