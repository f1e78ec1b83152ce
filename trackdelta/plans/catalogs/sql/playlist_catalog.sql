-- uses: upsert_playlist_catalog
SELECT * EXCLUDE (source_capture_id) FROM upsert_playlist_catalog
