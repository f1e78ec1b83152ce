SELECT * REPLACE (
    CASE change_type WHEN 'ADD' THEN l.new_name WHEN 'DEL' THEN coalesce(l.new_name, l.old_name) ELSE l.old_name END
        AS old_name,
    if(change_type = 'DEL', coalesce(l.new_name, l.old_name), l.new_name) AS new_name)
FROM song_log l
