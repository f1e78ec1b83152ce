"""Merge counts of added and deleted songs into a playlist log to complete an interrupted comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, nullifzero, struct, when

from trackdelta.functions.changes import ADD, DEL, is_change_type
from trackdelta.operators.constraints import conform_to_schema
from trackdelta.operators.merge import find_missing_rows, update_matched
from trackdelta.plans.captures.days import get_rows_for_captures
from trackdelta.schemas import PLAYLIST_LOG

COUNTER_COLUMNS = {ADD: "songs_added", DEL: "songs_deleted"}


def count_membership_changes(membership_changes: DataFrame) -> DataFrame:
    """Count ``songs_added`` and ``songs_deleted`` per account, day and playlist with at least one such change."""
    count_exprs = [
        count_if(is_change_type(change_type)).alias(counter)
        for change_type, counter in COUNTER_COLUMNS.items()
    ]
    return (
        membership_changes.filter(is_change_type(*COUNTER_COLUMNS))
        .groupBy(*PLAYLIST_LOG.key)
        .agg(*count_exprs)
    )


def get_counts_with_names(
    days: DataFrame,
    membership_changes: DataFrame,
    playlists: DataFrame,
    change_type: str,
) -> DataFrame:
    """Return the counts for one change type, joined to the playlist name.

    Names come from the snapshot for additions and from the baseline for deletions, so deleted playlists are retained.
    """
    name_capture_id = col(
        "capture_id" if change_type == ADD else "baseline_capture_id"
    ).alias("capture_id")
    names = get_rows_for_captures(
        playlists,
        days.select(
            "account_id", col("snapshot_date").alias("change_date"), name_capture_id
        ),
    )
    counts = count_membership_changes(
        membership_changes.filter(is_change_type(change_type))
    )
    counts_with_names = counts.join(
        names.select(*PLAYLIST_LOG.key, "name").distinct(), list(PLAYLIST_LOG.key)
    )
    return counts_with_names.select(
        *PLAYLIST_LOG.key, "name", COUNTER_COLUMNS[change_type]
    )


def update_counters(playlist_log: DataFrame, counts: DataFrame) -> DataFrame:
    """Overwrite the log's counters with any positive counts, leaving change types and names unchanged."""
    positive_counts = counts.withColumns(
        {counter: nullifzero(counter) for counter in COUNTER_COLUMNS.values()}
    )
    return update_matched(playlist_log, positive_counts, PLAYLIST_LOG.key)


def counts_to_log_rows(counts: DataFrame, playlist_catalog: DataFrame) -> DataFrame:
    """Convert counts to playlist log rows, with names from the catalog and schema defaults for missing columns."""
    names = playlist_catalog.select(
        "account_id",
        "pid",
        col("name").alias("old_name"),
        col("name").alias("new_name"),
    )
    return conform_to_schema(counts.join(names, ["account_id", "pid"]), PLAYLIST_LOG)


def merge_counts(
    playlist_log: DataFrame, counts: DataFrame, playlist_catalog: DataFrame
) -> DataFrame:
    """Upsert counts into the playlist log. New rows are inserted only for playlists in the catalog."""
    new_rows = find_missing_rows(
        playlist_log, counts_to_log_rows(counts, playlist_catalog), PLAYLIST_LOG.key
    )
    return update_counters(playlist_log, counts).unionByName(new_rows)


def with_merge_action(merged_log: DataFrame, playlist_log: DataFrame) -> DataFrame:
    """Add an ``action`` column indicating whether the merge inserted, updated or kept the row."""
    counters = struct(*COUNTER_COLUMNS.values())
    previous_counters = playlist_log.select(*PLAYLIST_LOG.key, counters.alias("before"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != counters, "updated")
        .otherwise("kept")
    )
    return merged_log.join(previous_counters, list(PLAYLIST_LOG.key), "left").select(
        *merged_log.columns, action.alias("action")
    )
