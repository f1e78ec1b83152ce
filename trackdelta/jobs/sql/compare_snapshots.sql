-- uses: playlist_changes, latest_captures
SELECT p.* FROM playlist_changes p JOIN latest_captures l ON l.account_id = p.account_id AND snapshot_date = change_date
