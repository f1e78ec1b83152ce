"""Replay the membership log.

Windows in this module are partitioned by account, playlist and song. The log has at most one row per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    when,
)

from trackdelta.functions.changes import ADD, DEL, is_change_type
from trackdelta.functions.dates import DateRange, max_date_subquery, week_start
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.merge import latest_by_key
from trackdelta.schemas import ACCOUNT_DAY_KEY, PLAYLIST_CATALOG

MEMBERSHIP_KEY = ("account_id", "pid", "sid")
RETENTION_HORIZONS = (1, 7, 14, 28)


def membership_window() -> WindowSpec:
    return Window.partitionBy(*MEMBERSHIP_KEY).orderBy("change_date")


def get_membership_events(membership_log: DataFrame) -> DataFrame:
    """Return the log's additions and deletions, with a boolean ``added`` column in place of the change type."""
    return membership_log.filter(is_change_type(ADD, DEL)).select(
        *MEMBERSHIP_KEY, "change_date", is_change_type(ADD).alias("added")
    )


def last_moves(all_moves: DataFrame) -> DataFrame:
    """Return the latest event for each membership, which determines whether the song is in the playlist."""
    return all_moves.groupBy(*MEMBERSHIP_KEY).agg(
        F.max("change_date").alias("change_date"),
        max_by("added", "change_date").alias("added"),
    )


def build_membership_periods(membership_log: DataFrame) -> DataFrame:
    """Return each period a song spent in a playlist, from ``added_on`` to ``removed_on`` (exclusive, null if open).

    Redundant events (adding a song that is already present, or deleting one that is absent) are ignored.
    """
    return (
        get_membership_events(membership_log)
        .withColumn("was_in", lag("added", default=False).over(membership_window()))
        .filter(col("added") != col("was_in"))
        .withColumn("removed_on", lead("change_date").over(membership_window()))
        .filter("added")
        .select(
            *MEMBERSHIP_KEY,
            row_number().over(membership_window()).alias("spell_no"),
            col("change_date").alias("added_on"),
            "removed_on",
        )
    )


def compute_period_durations(membership_log: DataFrame) -> DataFrame:
    """Return membership periods with their duration in days. Open periods are measured to the log's latest date."""
    end_date = coalesce("removed_on", max_date_subquery(membership_log))
    return build_membership_periods(membership_log).withColumn(
        "days_in", datediff(end_date, "added_on")
    )


def get_playlists_as_of(
    playlist_log: DataFrame, membership_log: DataFrame, as_of: date
) -> DataFrame:
    """Return each playlist that existed at the end of ``as_of``, with its name and its song IDs in ascending order."""
    playlist_key = list(PLAYLIST_CATALOG.key)
    date_range = DateRange(last=as_of)
    playlist_events = date_range.select(playlist_log).select(
        *playlist_key, "change_date", "change_type", "new_name"
    )
    active_playlists = latest_by_key(
        playlist_events, playlist_key, ["change_date"]
    ).filter(~is_change_type(DEL))
    active_memberships = last_moves(
        get_membership_events(date_range.select(membership_log))
    ).filter("added")
    playlist_songs = active_memberships.groupBy(*playlist_key).agg(
        sort_array(collect_list("sid")).alias("sids")
    )
    sids = coalesce("sids", array())
    return active_playlists.join(playlist_songs, playlist_key, "left").select(
        *playlist_key,
        col("new_name").alias("name"),
        col("change_date").alias("last_changed"),
        size(sids).alias("n_songs"),
        sids.alias("sids"),
    )


def compute_weekly_net_changes(membership_log: DataFrame) -> DataFrame:
    """Return the net change per membership and week, dropping weeks whose first and last events cancel out."""
    first_is_add = min_by("added", "change_date")
    last_is_add = max_by("added", "change_date")
    return (
        get_membership_events(membership_log)
        .groupBy(
            "account_id", week_start("change_date").alias("week_start"), "pid", "sid"
        )
        .agg(
            when(first_is_add & last_is_add, ADD)
            .when(~first_is_add & ~last_is_add, DEL)
            .alias("change_type"),
            F.max("change_date").alias("last_date"),
            count("*").alias("n_changes"),
        )
        .filter(col("change_type").isNotNull())
    )


def find_moved_songs(
    membership_log: DataFrame, playlist_catalog: DataFrame
) -> DataFrame:
    """Find songs removed from one of an account's own playlists and added to another on the same day."""
    song_day_key = [*ACCOUNT_DAY_KEY, "sid"]
    owned_playlists = playlist_catalog.filter(~col("subscribed")).select(
        *PLAYLIST_CATALOG.key
    )
    owned_events = lookup_join(
        get_membership_events(membership_log),
        owned_playlists,
        PLAYLIST_CATALOG.key,
        "semi",
    )

    def collect_pids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("pid"))))

    # Filter to moved songs first, to avoid collecting large arrays for songs that were only added to many playlists.
    moved_songs = (
        owned_events.groupBy(*song_day_key)
        .agg((F.min("added") != F.max("added")).alias("moved"))
        .filter("moved")
    )
    return (
        lookup_join(owned_events, moved_songs, song_day_key, "semi")
        .groupBy(*song_day_key)
        .agg(
            collect_pids(~col("added")).alias("from_pids"),
            collect_pids(col("added")).alias("to_pids"),
        )
    )


def retention(
    membership_log: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute the share of additions not deleted within each horizon (in days), by weekly cohort.

    An addition counts towards a horizon only if the log covers that entire horizon.
    """
    descending_window = Window.partitionBy(*MEMBERSHIP_KEY).orderBy(desc("change_date"))
    next_deletion = F.min(when(~col("added"), col("change_date"))).over(
        descending_window
    )
    cohorts = (
        get_membership_events(membership_log)
        .withColumn("deleted_on", next_deletion)
        .filter("added")
        .groupBy("change_date", "deleted_on")
        .agg(count("*").alias("additions"))
    )
    horizon_date = date_add("change_date", "horizon_days")
    retained_count = when(col("deleted_on") <= horizon_date, 0).otherwise(
        col("additions")
    )
    return (
        cohorts.withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(horizon_date <= max_date_subquery(membership_log))
        .groupBy(week_start("change_date").alias("cohort_week"), "horizon_days")
        .agg(
            F.sum("additions").alias("n_observed"),
            F.sum(retained_count).alias("n_retained"),
        )
        .withColumn("retention", col("n_retained") / col("n_observed"))
    )
