-- uses: loaded_song_changes
FROM loaded_song_changes
