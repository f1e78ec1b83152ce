-- uses: song_sides
SELECT account_id, change_date, 'CHG' AS change_type, sid, o.available AS old_available,
       n.available AS new_available, o.name AS old_name, n.name AS new_name
FROM song_sides o JOIN song_sides n USING (account_id, change_date, sid)
WHERE NOT o.is_new AND n.is_new AND (o.name IS DISTINCT FROM n.name OR o.available IS DISTINCT FROM n.available)
