WITH objects AS (
    SELECT DISTINCT capture_id, seq, kind, request_key, received_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM responses
), fields AS (
    SELECT *, doc ->> 'code' AS code,
           CASE kind WHEN 'listing' THEN doc -> 'playlist' END AS playlists_json,
           CASE kind WHEN 'detail' THEN doc -> '$.playlist.tracks' WHEN 'songs' THEN doc -> 'songs' END AS songs_json,
           CASE kind WHEN 'detail' THEN doc -> '$.playlist.trackIds' END AS listed_json,
           CASE WHEN kind IN ('detail', 'songs') THEN doc -> 'privileges' END AS privileges_json
    FROM objects
)
SELECT capture_id, seq, kind, request_key, received_at, code,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN code IS DISTINCT FROM '200' THEN 'bad_code'
            WHEN kind = 'listing' AND (doc -> 'more')::VARCHAR IS DISTINCT FROM 'false' THEN 'partial'
            ELSE 'valid' END AS verdict,
       coalesce(from_json(playlists_json, '[{"id": "BIGINT", "name": "VARCHAR", "coverImgUrl": "VARCHAR",
                                             "trackCount": "BIGINT", "subscribed": "BOOLEAN"}]'), []) AS playlists,
       CASE kind WHEN 'detail' THEN (doc ->> '$.playlist.id')::BIGINT END AS pid,
       coalesce(from_json(songs_json, '[{"id": "BIGINT", "name": "VARCHAR"}]'), []) AS songs,
       coalesce([p.st FOR p IN from_json(privileges_json, '[{"st": "BIGINT"}]')], []) AS statuses,
       coalesce([t.id FOR t IN from_json(listed_json, '[{"id": "BIGINT"}]')], [])[len(songs) + 1:] AS overflow
FROM fields
