-- uses: membership_report, song_report
WITH moves AS (FROM membership_report WHERE change_type IN ('ADD', 'DEL'))
SELECT account_id, change_date, pid, sid, s.change_type, old_name, new_name, old_available, new_available,
       m.change_type IS NOT NULL AS overrides
FROM song_report s LEFT JOIN moves m USING (account_id, change_date, pid, sid)
UNION ALL
SELECT account_id, change_date, pid, sid, change_type, name, name, available, available, false
FROM moves ANTI JOIN song_report USING (account_id, change_date, pid, sid)
