SELECT * REPLACE (if(change_type = 'ADD', l.new_name, l.old_name) AS old_name,
                  if(change_type = 'DEL', l.old_name, l.new_name) AS new_name)
FROM playlist_log l
