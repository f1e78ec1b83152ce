-- uses: playlist_changes
FROM playlist_changes
