-- uses: report_order
SELECT account_id, change_date, pid,
       concat(CASE change_type WHEN 'ADD' THEN '新增' WHEN 'DEL' THEN '删除' END, if(subscribed, '收藏', ''), '歌单：')
           AS label,
       concat(if(change_type = 'CHG' AND old_name IS DISTINCT FROM new_name, concat(old_name, ' ⇒ '), ''), new_name)
           AS title,
       concat('歌曲+', songs_added, '-', songs_deleted) AS preview,
       concat('https://music.example/playlist?id=', pid) AS link
FROM report_order
