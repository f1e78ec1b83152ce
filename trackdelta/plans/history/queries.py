"""Queries for song and playlist history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackdelta.operators.joins import union_by_name
from trackdelta.plans.captures.current import read_current_songs, join_current_playlists
from trackdelta.plans.captures.days import snapshot_days
from trackdelta.plans.changes.compare import song_diff, find_song_edits
from trackdelta.plans.history import memberships, songs
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
)
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.tables import (
    open_tables,
    read_snapshots,
    read_table,
    read_tables,
)


def song_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the song snapshots as an SCD Type 2 history with validity periods.

    A version stays valid while the song is unchanged in the account's snapshots. ``valid_to`` is exclusive, and null
    for the current version.
    """
    captures, song_snapshots = read_tables(spark, data_dir, CAPTURES, SONG_SNAPSHOTS)
    history = songs.build_song_versions(
        song_diff(snapshot_days(captures), song_snapshots)
    )
    return export_parquet(history, output or new_scratch_path(spark, "song-versions"))


def availability_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and outcome of each takedown."""
    return songs.find_outages(read_table(spark, data_dir, SONG_LOG))


def lost_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently unplayable songs in each account's playlists, with their takedown date and prior name."""
    tables = open_tables(spark, data_dir)
    snapshot_edits = find_song_edits(
        snapshot_days(tables.read(CAPTURES)), tables.read(SONG_SNAPSHOTS)
    )
    # Use both sources: the log has a longer history, but the snapshots may not have been diffed into it yet.
    sources = enumerate((tables.read(SONG_LOG), snapshot_edits))
    changes = union_by_name(
        df.withColumn("precedence", lit(precedence)) for precedence, df in sources
    )
    return songs.add_last_takedown(
        changes,
        join_current_playlists(
            tables, read_current_songs(tables).filter(~col("available"))
        ),
    )


def stable_membership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return membership changes with both the point-in-time and the current attributes of each song."""
    return songs.get_point_in_time_memberships(
        *read_tables(spark, data_dir, MEMBERSHIP_LOG, SONG_LOG, SONG_CATALOG)
    )


def playlist_playability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of playable songs per playlist and snapshot day."""
    tables = open_tables(spark, data_dir)
    return songs.compute_playability(
        snapshot_days(tables.read(CAPTURES)), read_snapshots(tables)
    )


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods that each song spent in each playlist."""
    return memberships.compute_period_durations(
        read_table(spark, data_dir, MEMBERSHIP_LOG)
    )


def restore_playlists_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 2, 15),
    output: str | None = None,
) -> DataFrame:
    """Write the state of every playlist as of a past date, rebuilt from the change logs only.

    This recovers playlists that have since been deleted or emptied, even if their snapshots no longer exist.
    """
    restored_playlists = memberships.get_playlists_as_of(
        *read_tables(spark, data_dir, PLAYLIST_LOG, MEMBERSHIP_LOG), as_of
    )
    return export_parquet(
        restored_playlists, output or new_scratch_path(spark, "restored-playlists")
    )


def compact_membership_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the membership log as weekly net changes, partitioned by week.

    Changes reverted within the same week are dropped, so replaying the weeks gives the same playlists from fewer rows.
    """
    weekly_changes = memberships.compute_weekly_net_changes(
        read_table(spark, data_dir, MEMBERSHIP_LOG)
    )
    return export_parquet(
        weekly_changes,
        output or new_scratch_path(spark, "weekly-memberships"),
        by="week_start",
    )


def song_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs that an account moved between its own playlists.

    The log records a move as a separate deletion and addition on the same day.
    """
    return memberships.find_moved_songs(
        *read_tables(spark, data_dir, MEMBERSHIP_LOG, PLAYLIST_CATALOG)
    )


def song_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of added songs still in their playlist after 1, 7, 14 and 28 days, by weekly cohort."""
    return memberships.retention(read_table(spark, data_dir, MEMBERSHIP_LOG))
