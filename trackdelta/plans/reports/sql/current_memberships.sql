-- uses: latest_captures
SELECT DISTINCT account_id, pid, subscribed, sid
FROM latest_captures JOIN playlist_snapshots USING (capture_id) JOIN membership_snapshots USING (capture_id, pid)
