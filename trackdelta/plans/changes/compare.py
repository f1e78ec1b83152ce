"""Diff snapshots against their baselines, for any number of accounts and days in one plan.

``days`` defines the comparisons: ``account_id``, ``snapshot_date``, ``capture_id`` and ``baseline_capture_id``,
one row per account and date. Snapshot rows are shuffled by their full key, so a very large account or playlist
does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from trackdelta.functions.changes import (
    CHG,
    differs,
    is_restoration,
    is_takedown,
    is_change_type,
)
from trackdelta.operators import diff
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import lookup_join
from trackdelta.schemas import (
    ACCOUNT_DAY_KEY,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_LOG,
)
from trackdelta.sources.scratch import materialise
from trackdelta.sources.tables import Snapshots


def _get_comparison_sides(days: DataFrame) -> DataFrame:
    """Explode each comparison into its new and baseline captures. An account's first day has no baseline."""
    sides = array(
        struct("capture_id", lit(True).alias("is_new")),
        struct(
            col("baseline_capture_id").alias("capture_id"), lit(False).alias("is_new")
        ),
    )
    return days.select(
        "account_id", col("snapshot_date").alias("change_date"), inline(sides)
    )


def _diff_snapshots(
    days: DataFrame,
    snapshot_rows: DataFrame,
    id_columns: Sequence[str],
    tracked_columns: Sequence[str] = (),
) -> DataFrame:
    return diff.compute_daily_diffs(
        snapshot_rows,
        _get_comparison_sides(days),
        "capture_id",
        [*id_columns, "account_id"],
        tracked_columns,
        ["name"],
    )


def diff_playlists(days: DataFrame, playlists: DataFrame) -> DataFrame:
    """Return playlists that were added, deleted or renamed. Only the name is tracked."""
    changes = _diff_snapshots(days, playlists, ["pid"], ["name"])
    return changes.select(
        *ACCOUNT_DAY_KEY, "change_type", "pid", "old_name", "new_name"
    )


def song_diff(days: DataFrame, songs: DataFrame) -> DataFrame:
    """Return song log rows. For additions and deletions, the missing side has the same name and null availability."""
    return _diff_snapshots(days, songs, ["sid"], ["available", "name"]).select(
        *SONG_LOG.columns
    )


def find_song_edits(days: DataFrame, songs: DataFrame) -> DataFrame:
    """Return song log rows for renames and availability changes only. Days without a baseline are skipped."""
    return song_diff(days.filter(col("baseline_capture_id").isNotNull()), songs).filter(
        is_change_type(CHG)
    )


def membership_diff(days: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return membership log rows: the (playlist, song) pairs present in only one of the two snapshots."""
    return _diff_snapshots(days, memberships, ["sid", "pid"]).select(
        *MEMBERSHIP_LOG.columns
    )


def diff_playlist_fields(
    days: DataFrame,
    playlists: DataFrame,
    tracked_columns: Sequence[str] = PLAYLIST_SNAPSHOTS.values,
) -> DataFrame:
    """Return one row per tracked column that changed in a playlist present in both snapshots."""
    return diff.unpivot_field_changes(
        _diff_snapshots(days, playlists, ["pid"], tracked_columns),
        PLAYLIST_LOG.key,
        tracked_columns,
    )


def holders(
    days: DataFrame, song_changes: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join each edited song's log row to the song's membership rows in that day's snapshot."""
    captures = days.select(
        "account_id", col("snapshot_date").alias("change_date"), "capture_id"
    )
    song_edits = materialise(
        lookup_join(song_changes.filter(is_change_type(CHG)), captures, ACCOUNT_DAY_KEY)
    )
    join_keys = ["capture_id", "sid"]
    # The Bloom filter drops memberships of unedited songs at scan time, regardless of the number of edits.
    return lookup_join(
        apply_bloom_filter(
            memberships.select(*MEMBERSHIP_SNAPSHOTS.columns), song_edits, join_keys
        ),
        song_edits,
        join_keys,
    )


def propagate_song_changes(
    days: DataFrame, song_changes: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return the playlists that contain an edited song, with counts by edit type."""
    playlist_key = [*ACCOUNT_DAY_KEY, "capture_id", "pid"]
    edit_flags = {
        "renamed": differs("name"),
        "taken_down": is_takedown(),
        "restored": is_restoration(),
    }
    counts = (
        holders(days, song_changes.withColumns(edit_flags), snapshots.memberships)
        .select(*playlist_key, "sid", *edit_flags)
        .distinct()
        .groupBy(*playlist_key)
        .agg(
            count("*").alias("changed_songs"),
            *(count_if(flag).alias(flag) for flag in edit_flags),
        )
    )
    counts_with_names = lookup_join(snapshots.playlists, counts, ["capture_id", "pid"])
    return counts_with_names.select(
        *PLAYLIST_LOG.key, "name", "changed_songs", *edit_flags
    ).distinct()


def roll_up_playlists(
    days: DataFrame,
    snapshots: Snapshots,
    song_changes: DataFrame,
    membership_changes: DataFrame,
) -> DataFrame:
    """Return log rows for playlists that were added, deleted or renamed, or whose songs changed.

    Song edits mark the playlist as changed but do not affect its counters.
    """
    playlists = lookup_join(
        snapshots.playlists.select(*PLAYLIST_SNAPSHOTS.columns),
        _get_comparison_sides(days),
        "capture_id",
    )
    affected_memberships = holders(days, song_changes, snapshots.memberships)
    rollup = diff.roll_up_changes(
        playlists, membership_changes, affected_memberships, PLAYLIST_LOG.key, ["name"]
    )
    column_renames = {"links_added": "songs_added", "links_deleted": "songs_deleted"}
    return rollup.withColumnsRenamed(column_renames).select(*PLAYLIST_LOG.columns)


def playlist_changes(days: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Compute only the playlist log, without retaining the song and membership logs."""
    return roll_up_playlists(
        days,
        snapshots,
        find_song_edits(days, snapshots.songs),
        membership_diff(days, snapshots.memberships),
    )
