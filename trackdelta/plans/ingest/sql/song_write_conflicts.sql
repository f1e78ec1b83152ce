-- uses: song_entries, extract_songs
SELECT capture_id, sid, count(*) AS n_entries, count(DISTINCT (e.name, e.available)) AS n_variants,
       k.name AS kept_name, k.available AS kept_available,
       count(*) FILTER (e.name IS DISTINCT FROM k.name OR e.available <> k.available) AS n_overruled
FROM song_entries e JOIN extract_songs k USING (capture_id, sid)
GROUP BY capture_id, sid, k.name, k.available
HAVING n_variants > 1
