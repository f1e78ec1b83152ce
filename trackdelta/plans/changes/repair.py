"""Backfill ``old_name`` and ``new_name`` on added and deleted rows, where older logs populate only one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from trackdelta.functions.changes import ADD, DEL, is_change_type


def _copy_names(log: DataFrame, new_to_old: Column, old_to_new: Column) -> DataFrame:
    old_name = col("old_name")
    new_name = col("new_name")
    return log.withColumns(
        {
            "old_name": when(new_to_old, new_name).otherwise(old_name),
            "new_name": when(old_to_new, old_name).otherwise(new_name),
        }
    )


def repair_playlist_log(playlist_log: DataFrame) -> DataFrame:
    """Copy ``new_name`` to ``old_name`` for added playlists, and the reverse for deleted playlists."""
    return _copy_names(
        playlist_log, new_to_old=is_change_type(ADD), old_to_new=is_change_type(DEL)
    )


def is_deleted_with_only_old_name() -> Column:
    """Return a predicate matching deleted songs that have an ``old_name`` but no ``new_name``."""
    return is_change_type(DEL) & col("new_name").isNull() & col("old_name").isNotNull()


def repair_song_log(song_log: DataFrame, literal: bool = False) -> DataFrame:
    """Copy ``new_name`` to ``old_name`` for added and deleted songs.

    If that would overwrite a deleted song's only name with null, copy in the other direction, unless ``literal`` is set.
    """
    use_old_name = lit(False) if literal else is_deleted_with_only_old_name()
    return _copy_names(
        song_log,
        new_to_old=is_change_type(ADD, DEL) & ~use_old_name,
        old_to_new=use_old_name,
    )
