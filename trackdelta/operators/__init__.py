"""Generic DataFrame operators with no playlist-specific logic: diffs, merges, ranking, set joins and graph algorithms."""
