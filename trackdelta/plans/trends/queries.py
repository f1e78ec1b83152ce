"""Queries that aggregate changes across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackdelta.plans.reports.daily import Reports
from trackdelta.plans.trends import rankings, sketches, volumes
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_LOG,
)
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.tables import (
    open_tables,
    read_accounts,
    read_table,
    read_tables,
)


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 songs by the number of accounts that added them."""
    return rankings.build_weekly_chart(
        *read_tables(spark, data_dir, MEMBERSHIP_LOG, PLAYLIST_LOG)
    )


def takedown_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's song takedowns by the number of affected accounts and playlists."""
    return rankings.rank_takedowns_by_impact(
        *read_tables(spark, data_dir, SONG_LOG, MEMBERSHIP_LOG)
    )


def change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate change volumes by week, time zone and subscription status, with all subtotals."""
    tables = open_tables(spark, data_dir)
    return volumes.build_volume_cube(Reports(tables).playlists(), read_accounts(tables))


def change_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account's change volume spiked relative to the previous two weeks.

    A spike is at least ten songs added or deleted, and more than five times the daily mean.
    """
    return volumes.detect_spikes(read_table(spark, data_dir, PLAYLIST_LOG))


def playlist_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitored accounts following each playlist, on each day its followers changed."""
    return volumes.followers(Reports(open_tables(spark, data_dir)).playlists())


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct songs, playlists and memberships monitored, per day and overall."""
    return sketches.estimate_daily_reach(
        *read_tables(spark, data_dir, CAPTURES, MEMBERSHIP_SNAPSHOTS)
    )


def approx_rolling_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate distinct counts over rolling 7- and 28-day windows."""
    daily_sketches = sketches.build_daily_change_sketches(
        read_table(spark, data_dir, MEMBERSHIP_LOG)
    )
    return sketches.estimate_rolling_changes(
        export_parquet(
            daily_sketches, output or new_scratch_path(spark, "change-sketches")
        )
    )


def approx_playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of playlist size per day."""
    tables = read_tables(
        spark, data_dir, CAPTURES, PLAYLIST_SNAPSHOTS, MEMBERSHIP_SNAPSHOTS
    )
    return sketches.estimate_playlist_size_quantiles(*tables)


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs that account for at least 0.1% of all membership changes.

    There are no false negatives, and each count's error is at most 0.02% of all changes. Runs in a single pass
    without shuffling the log.
    """
    return sketches.find_frequent_songs(read_table(spark, data_dir, MEMBERSHIP_LOG))
