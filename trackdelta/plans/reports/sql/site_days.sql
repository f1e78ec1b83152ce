-- uses: report_timeline, report_page
SELECT account_id, change_date, heading, summary,
       if(change_date > (SELECT min(change_date) FROM playlist_log), change_date - 1, NULL) AS earlier_date,
       count(pid) - count(sid) AS n_playlists, count(sid) AS n_songs,
       count(*) FILTER (old_greyed OR new_greyed) AS n_greyed
FROM report_timeline LEFT JOIN report_page USING (account_id, change_date)
GROUP BY account_id, change_date, heading, summary
