-- uses: song_entries
SELECT sid, name, available, received_at, capture_id
FROM song_entries
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY received_at DESC, capture_id DESC, seq DESC, position DESC) = 1
