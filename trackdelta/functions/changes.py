"""Change type constants and column expressions for change log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit

ADD, DEL, CHG = "ADD", "DEL", "CHG"

# Listed in report sort order.
CHANGE_TYPES = (ADD, DEL, CHG)


def is_change_type(*change_types: str) -> Column:
    return col("change_type").isin(*change_types)


def change_type_order() -> Column:
    """Return the 1-based position of ``change_type`` in report sort order."""
    return array_position(lit(list(CHANGE_TYPES)), col("change_type"))


def differs(field: str) -> Column:
    """Check whether ``old_<field>`` and ``new_<field>`` differ, using null-safe comparison."""
    return ~col(f"old_{field}").eqNullSafe(col(f"new_{field}"))


def is_takedown() -> Column:
    """Check whether an account's existing song changed from available to unavailable."""
    return is_change_type(CHG) & col("old_available") & ~col("new_available")


def is_restoration() -> Column:
    """Check whether an account's existing song changed from unavailable to available."""
    return is_change_type(CHG) & ~col("old_available") & col("new_available")


def playlist_aggregates() -> list[Column]:
    """Return playlist log aggregates that total the playlists and songs added and deleted."""
    return [
        count_if(is_change_type(ADD)).alias("playlists_added"),
        count_if(is_change_type(DEL)).alias("playlists_deleted"),
        F.sum("songs_added").alias("songs_added"),
        F.sum("songs_deleted").alias("songs_deleted"),
    ]
