-- uses: song_entries
SELECT capture_id, seq, position, sid, status, available FROM song_entries
