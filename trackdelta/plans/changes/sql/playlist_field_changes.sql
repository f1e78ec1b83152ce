-- uses: playlist_sides
WITH fields AS (
    SELECT account_id, change_date, pid, is_new,
           unnest(['name', 'subscribed', 'track_count', 'cover_url']) AS field,
           unnest([name, subscribed::VARCHAR, track_count::VARCHAR, cover_url]) AS value
    FROM playlist_sides
)
SELECT account_id, change_date, pid, field, o.value AS old_value, n.value AS new_value
FROM fields o JOIN fields n USING (account_id, change_date, pid, field)
WHERE NOT o.is_new AND n.is_new AND o.value IS DISTINCT FROM n.value
