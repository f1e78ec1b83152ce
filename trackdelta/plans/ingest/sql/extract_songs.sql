-- uses: song_entries
SELECT capture_id, sid, name, available, seq
FROM song_entries
QUALIFY row_number() OVER (PARTITION BY capture_id, sid ORDER BY seq DESC, position DESC) = 1
