SELECT playlist_log.*, subscribed FROM playlist_log JOIN playlist_catalog USING (account_id, pid)
