"""Graph analysis of playlists and songs: group related entities and track them across id changes."""
