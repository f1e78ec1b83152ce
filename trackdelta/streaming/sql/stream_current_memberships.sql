-- uses: logged_moves
SELECT account_id, pid, sid, change_date AS added_on
FROM logged_moves WHERE change_type = 'ADD' AND superseded_on IS NULL
