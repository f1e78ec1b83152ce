-- uses: membership_sides
SELECT account_id, change_date, 'DEL' AS change_type, sid, pid FROM membership_sides WHERE NOT is_new
EXCEPT
SELECT account_id, change_date, 'DEL', sid, pid FROM membership_sides WHERE is_new
