-- uses: payloads
SELECT capture_id, seq, (place - 1)::INT AS position, entry.id AS pid, entry.name AS name,
       entry.subscribed AS subscribed, entry.trackCount AS track_count, entry.coverImgUrl AS cover_url
FROM (SELECT capture_id, seq, unnest(playlists) AS entry, generate_subscripts(playlists, 1) AS place
      FROM payloads WHERE verdict = 'valid')
