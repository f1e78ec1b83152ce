"""Snapshot change analytics for playlists and songs, on PySpark."""

__version__ = "0.1.0"
