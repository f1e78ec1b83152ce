-- uses: report_tree, playlist_labels, song_labels
SELECT account_id, change_date,
       row_number() OVER (PARTITION BY account_id, change_date
                          ORDER BY position, list_position([item.sid FOR item IN items], sid) NULLS FIRST) AS line_no,
       pid, sid, label, title, preview, old_greyed, new_greyed, link
FROM (FROM playlist_labels UNION ALL BY NAME FROM song_labels) JOIN report_tree USING (account_id, change_date, pid)
