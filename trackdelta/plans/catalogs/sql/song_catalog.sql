-- uses: upsert_song_catalog
SELECT * EXCLUDE (source_capture_id) FROM upsert_song_catalog
