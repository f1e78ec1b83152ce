-- uses: current_memberships
SELECT song_log.*, pid FROM song_log JOIN current_memberships USING (account_id, sid) WHERE change_type = 'CHG'
