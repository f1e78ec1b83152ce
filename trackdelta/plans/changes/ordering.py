"""Detect changes to song order in playlists. Snapshots do not store positions, so order is read from the responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    concat,
    lag,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.captures.days import get_rows_for_captures
from trackdelta.plans.ingest.flatten import member_ids
from trackdelta.plans.ingest.payloads import DETAIL, is_kind, is_valid
from trackdelta.schemas import PLAYLIST_LOG


def _with_predecessors(sids: Column) -> Column:
    """Pair each song ID with the preceding one, which is null for the first song."""
    predecessors = F.slice(concat(array(lit(None)), sids), 1, size(sids))
    return zip_with(
        sids,
        predecessors,
        lambda sid, previous: struct(sid.alias("sid"), previous.alias("previous")),
    )


def find_reordered_playlists(runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find playlists whose retained songs changed order since the account's previous day with that playlist.

    Each day's order comes from its last valid detail response. ``songs_kept`` counts the songs in both versions and
    ``songs_displaced`` counts those whose predecessor among them changed, so additions and deletions alone do not
    count as reordering. Array sizes are bounded by the size of a single response.
    """
    details = payloads.filter(
        is_kind(DETAIL) & is_valid() & col("pid").isNotNull()
    ).select(
        "capture_id",
        "seq",
        "pid",
        array_distinct(array_compact(member_ids())).alias("sids"),
    )
    daily_details = get_rows_for_captures(
        details,
        runs.select(
            "capture_id", "account_id", col("snapshot_date").alias("change_date")
        ),
    )
    playlist_window = Window.partitionBy("account_id", "pid").orderBy("change_date")
    common_sids = {
        "old": array_intersect("previous_sids", "sids"),
        "new": array_intersect("sids", "previous_sids"),
    }
    old_pairs, new_pairs = (
        sort_array(_with_predecessors(col(side))) for side in common_sids
    )
    displaced_flags = zip_with(old_pairs, new_pairs, lambda old, new: old != new)
    return (
        latest_by_key(daily_details, PLAYLIST_LOG.key, ["capture_id", "seq"])
        .withColumn("previous_date", lag("change_date").over(playlist_window))
        .withColumn("previous_sids", lag("sids").over(playlist_window))
        .withColumns(common_sids)
        .filter(col("old") != col("new"))
        .select(
            *PLAYLIST_LOG.key,
            "previous_date",
            size("new").alias("songs_kept"),
            size(array_remove(displaced_flags, False)).alias("songs_displaced"),
        )
    )
