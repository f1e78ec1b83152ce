-- uses: catalog_writes
SELECT account_id, pid, name, subscribed, track_count, cover_url, source_capture_id
FROM (SELECT *, 0 AS step FROM main.playlist_catalog
      UNION ALL BY NAME
      FROM catalog_writes JOIN playlist_snapshots ON capture_id = source_capture_id)
QUALIFY row_number() OVER (PARTITION BY account_id, pid ORDER BY step DESC) = 1
