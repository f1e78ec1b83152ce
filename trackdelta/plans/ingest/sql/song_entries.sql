-- uses: payloads
SELECT capture_id, seq, kind, received_at, (place - 1)::INT AS position, entry.id AS sid, entry.name AS name,
       statuses[place] AS status, coalesce(statuses[place] >= 0, false) AS available
FROM (SELECT *, unnest(songs) AS entry, generate_subscripts(songs, 1) AS place FROM payloads WHERE verdict = 'valid')
WHERE entry.id IS NOT NULL
