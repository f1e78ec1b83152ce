-- uses: playlist_report
SELECT *, row_number() OVER (PARTITION BY account_id, change_date
                             ORDER BY subscribed, list_position(['ADD', 'DEL', 'CHG'], change_type), pid)::INT
           AS position
FROM playlist_report
WHERE change_type IN ('ADD', 'DEL', 'CHG')
