-- uses: playlists_added, playlists_deleted, playlists_renamed
FROM playlists_added UNION ALL FROM playlists_deleted UNION ALL FROM playlists_renamed
