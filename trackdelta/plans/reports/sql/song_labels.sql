-- uses: report_items
SELECT account_id, change_date, pid, sid,
       concat(CASE change_type WHEN 'ADD' THEN '新增' WHEN 'DEL' THEN '删除' END, '歌曲：') AS label,
       concat(if(change_type = 'CHG', concat(old_name, ' ⇒ '), ''), new_name) AS title,
       old_available IS NOT TRUE AS old_greyed, new_available IS NOT TRUE AS new_greyed,
       concat('https://music.example/song?id=', sid) AS link
FROM report_items
