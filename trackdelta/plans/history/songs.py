"""Song name and availability history.

Windows in this module are partitioned by account and song or playlist, with at most one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    equal_null,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from trackdelta.functions.changes import DEL, is_takedown, is_change_type
from trackdelta.functions.dates import is_in_period, max_date_subquery
from trackdelta.functions.text import null_if_empty
from trackdelta.operators.day_masks import (
    day_to_bitmask,
    truncate_to_month,
    explode_day_mask,
)
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.captures.days import get_rows_for_captures
from trackdelta.schemas import MEMBERSHIP_LOG, SONG_CATALOG
from trackdelta.sources.tables import Snapshots

SONG_KEY = SONG_CATALOG.key

_PLAYLIST_DAY_KEY = ["account_id", "snapshot_date", "pid"]


def _song_window() -> WindowSpec:
    return Window.partitionBy(*SONG_KEY).orderBy("change_date")


def build_song_versions(song_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 song versions, each valid from one change (inclusive) to the next (exclusive)."""
    return (
        song_changes.withColumn("valid_to", lead("change_date").over(_song_window()))
        .filter(~is_change_type(DEL))
        .select(
            *SONG_KEY,
            row_number().over(_song_window()).alias("version"),
            col("new_name").alias("name"),
            col("new_available").alias("available"),
            col("change_date").alias("valid_from"),
            "valid_to",
        )
    )


def find_outages(song_log: DataFrame) -> DataFrame:
    """Return each takedown with its end date, duration and outcome: removed, restored or still open."""
    outcome = when(is_change_type(DEL), "removed").when(
        col("new_available"), "restored"
    )
    end_event = when(
        outcome.isNotNull(),
        struct(col("change_date").alias("ended_on"), outcome.alias("outcome")),
    )
    later_rows_window = (
        Window.partitionBy(*SONG_KEY)
        .orderBy(desc("change_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        song_log.withColumn(
            "end", last(end_event, ignorenulls=True).over(later_rows_window)
        )
        .filter(is_takedown())
        .select(
            *SONG_KEY,
            col("change_date").alias("started_on"),
            "end.ended_on",
            coalesce("end.outcome", lit("open")).alias("outcome"),
            datediff(
                coalesce("end.ended_on", max_date_subquery(song_log)), "change_date"
            ).alias("days_out"),
        )
    )


def add_last_takedown(
    song_changes: DataFrame, unplayable_songs: DataFrame
) -> DataFrame:
    """Return each unplayable song with its playlist counts, its latest takedown date and its name before that.

    ``unplayable_songs`` has one row per song and playlist. The date and prior name are null for a song that was never
    playable. Ties between takedowns on the same date are broken by the higher ``precedence``.
    """
    takedowns = song_changes.filter(is_takedown()).select(
        *SONG_KEY,
        col("change_date").alias("lost_on"),
        col("old_name").alias("name_before"),
        "precedence",
    )
    last_takedowns = latest_by_key(takedowns, SONG_KEY, ["lost_on", "precedence"]).drop(
        "precedence"
    )
    is_subscribed = col("subscribed").eqNullSafe(True)
    return (
        unplayable_songs.groupBy(*SONG_KEY, "name")
        .agg(
            count_if(~is_subscribed).alias("n_own_playlists"),
            count_if(is_subscribed).alias("n_subscribed_playlists"),
        )
        .join(last_takedowns, list(SONG_KEY), "left")
    )


def get_point_in_time_memberships(
    membership_log: DataFrame, song_log: DataFrame, song_catalog: DataFrame
) -> DataFrame:
    """Join membership changes to the song's point-in-time and latest state, setting ``drifted`` where they differ."""
    historical_states = song_log.select(
        *SONG_KEY,
        col("change_date").alias("state_date"),
        lead("change_date").over(_song_window()).alias("state_end"),
        coalesce(null_if_empty(col("new_name")), "old_name").alias("name_then"),
        coalesce("new_available", "old_available").alias("available_then"),
    )
    current_states = song_catalog.select(
        *SONG_KEY,
        col("name").alias("name_now"),
        col("available").alias("available_now"),
        lit(True).alias("catalogued"),
    )
    changes_with_state = lookup_join(
        membership_log,
        historical_states,
        SONG_KEY,
        "left",
        where=is_in_period("change_date", "state_date", "state_end"),
    )
    is_unchanged = equal_null("name_then", "name_now") & equal_null(
        "available_then", "available_now"
    )
    has_drifted = (
        col("state_date").isNotNull() & col("catalogued").isNotNull() & ~is_unchanged
    )
    state_columns = [
        "state_date",
        "name_then",
        "available_then",
        "name_now",
        "available_now",
    ]
    return lookup_join(changes_with_state, current_states, SONG_KEY, "left").select(
        *MEMBERSHIP_LOG.columns, *state_columns, has_drifted.alias("drifted")
    )


def _count_songs_by_availability(days: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Count playable, unplayable and unknown songs per non-empty playlist and snapshot day."""
    capture_day_bits = days.select(
        "capture_id",
        "account_id",
        truncate_to_month("snapshot_date"),
        day_to_bitmask("snapshot_date").alias("day"),
    )
    song_month_key = [*SONG_KEY, "month"]
    playable_day_bit = when(col("available"), col("day"))
    availability_masks = (
        get_rows_for_captures(snapshots.songs, capture_day_bits)
        .groupBy(*song_month_key)
        .agg(
            bit_or(playable_day_bit).alias("playable_on"),
            bit_or("day").alias("known_on"),
        )
    )
    membership_masks = (
        get_rows_for_captures(snapshots.memberships, capture_day_bits)
        .groupBy(*song_month_key, "pid")
        .agg(bit_or("day").alias("held_on"))
    )
    joined_masks = lookup_join(
        membership_masks, availability_masks, song_month_key, "left"
    ).fillna(0)
    is_playable = col("playable")
    is_known = col("known")
    return (
        explode_day_mask(
            joined_masks,
            col("held_on"),
            "snapshot_date",
            playable="playable_on",
            known="known_on",
        )
        .groupBy(*_PLAYLIST_DAY_KEY)
        .agg(
            count("*").alias("n_songs"),
            count_if(is_playable).alias("n_playable"),
            count_if(is_known & ~is_playable).alias("n_unplayable"),
            count_if(~is_known).alias("n_unknown"),
        )
    )


def compute_playability(days: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Compute availability counts, playable share and change in unplayable songs per playlist and snapshot day."""
    daily_playlists = (
        get_rows_for_captures(snapshots.playlists, days)
        .select(*_PLAYLIST_DAY_KEY, "baseline_date")
        .distinct()
    )
    playlist_window = Window.partitionBy("account_id", "pid").orderBy("snapshot_date")
    was_in_baseline = lag("snapshot_date").over(playlist_window) == col("baseline_date")
    unplayable_change = when(
        was_in_baseline, col("n_unplayable") - lag("n_unplayable").over(playlist_window)
    )
    playable_share = try_divide("n_playable", col("n_playable") + col("n_unplayable"))
    return (
        daily_playlists.join(
            _count_songs_by_availability(days, snapshots), _PLAYLIST_DAY_KEY, "left"
        )
        .fillna(0)
        .withColumns(
            {"playable_share": playable_share, "unplayable_change": unplayable_change}
        )
        .drop("baseline_date")
    )
