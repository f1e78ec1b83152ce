-- uses: latest_captures
SELECT DISTINCT pid, sid FROM membership_snapshots JOIN latest_captures USING (capture_id)
