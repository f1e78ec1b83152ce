-- uses: songs_added, songs_deleted, songs_modified
FROM songs_added UNION ALL FROM songs_deleted UNION ALL FROM songs_modified
