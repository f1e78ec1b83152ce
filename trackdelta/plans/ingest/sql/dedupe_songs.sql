-- uses: extract_songs
SELECT capture_id, sid, name, available FROM extract_songs
