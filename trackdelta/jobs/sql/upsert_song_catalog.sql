-- uses: catalog_writes
SELECT account_id, sid, name, available, source_capture_id
FROM (SELECT *, 0 AS step FROM main.song_catalog
      UNION ALL BY NAME
      FROM catalog_writes JOIN song_snapshots ON capture_id = source_capture_id)
QUALIFY row_number() OVER (PARTITION BY account_id, sid ORDER BY step DESC) = 1
