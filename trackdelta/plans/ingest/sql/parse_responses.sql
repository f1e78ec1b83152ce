-- uses: payloads
SELECT capture_id, seq, kind, code, verdict, playlists, pid, songs, statuses, overflow FROM payloads
