-- uses: songs_modified, membership_sides, playlist_sides
SELECT account_id, change_date, pid, name, count(*) AS changed_songs,
       count(*) FILTER (old_name IS DISTINCT FROM new_name) AS renamed,
       count(*) FILTER (old_available AND NOT new_available) AS taken_down,
       count(*) FILTER (new_available AND NOT old_available) AS restored
FROM songs_modified
JOIN membership_sides m USING (account_id, change_date, sid)
JOIN playlist_sides p USING (account_id, change_date, pid)
WHERE m.is_new AND p.is_new
GROUP BY ALL
