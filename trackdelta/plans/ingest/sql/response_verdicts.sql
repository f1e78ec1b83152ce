-- uses: payloads
SELECT capture_id, seq, kind, code, verdict,
       CASE WHEN verdict = 'valid' THEN CASE kind WHEN 'listing' THEN len(playlists) ELSE len(songs) END END
           AS n_entries
FROM payloads
