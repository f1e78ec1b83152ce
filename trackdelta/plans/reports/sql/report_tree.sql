-- uses: report_order, report_items
WITH nested AS (
    SELECT account_id, change_date, pid,
           list(struct_pack(sid, change_type, old_name, new_name, old_available, new_available)
                ORDER BY list_position(['ADD', 'DEL', 'CHG'], change_type), sid) AS items
    FROM report_items GROUP BY ALL
)
SELECT report_order.*, coalesce(items, []) AS items
FROM report_order LEFT JOIN nested USING (account_id, change_date, pid)
