-- uses: payloads
SELECT capture_id, seq, kind, len(songs)::INT AS n_songs, len(statuses)::INT AS n_privileges,
       len(statuses) < len(songs) AS fatal
FROM payloads
WHERE verdict = 'valid' AND kind IN ('detail', 'songs') AND len(songs) <> len(statuses)
