-- uses: song_entries
SELECT capture_id, seq, position, sid, name, available FROM song_entries WHERE kind = 'songs'
