SELECT 'playlist_snapshots' AS table_name, * FROM playlist_snapshots
UNION BY NAME SELECT 'song_snapshots' AS table_name, * FROM song_snapshots
UNION BY NAME SELECT 'membership_snapshots' AS table_name, * FROM membership_snapshots
