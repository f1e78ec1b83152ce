SELECT membership_log.*, name, available FROM membership_log JOIN song_catalog USING (account_id, sid)
