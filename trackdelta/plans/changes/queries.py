"""Queries for changes between consecutive snapshot days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from trackdelta.functions.changes import ADD, CHG, DEL, is_change_type
from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.operators.diff import compare_periods
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.merge import insert_missing
from trackdelta.plans.captures.days import (
    get_finished_runs,
    snapshot_days,
    get_first_to_last_comparisons,
)
from trackdelta.plans.changes import compare, counters, ordering, repair
from trackdelta.plans.ingest.payloads import parse_responses, read_responses
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    FETCH_RUNS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SNAPSHOTS,
    SONG_LOG,
    SONG_SNAPSHOTS,
    TableSpec,
)
from trackdelta.sources.tables import (
    Folder,
    Snapshots,
    collect_distinct_dates,
    open_tables,
    read_snapshot_with_account,
    read_snapshots,
    read_table,
)


def _read_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_days(read_table(spark, data_dir, CAPTURES))


def _read_diff_inputs(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Read all snapshot days and the rows of one snapshot table."""
    tables = open_tables(spark, data_dir)
    return snapshot_days(tables.read(CAPTURES)), read_snapshot_with_account(
        tables, spec
    )


def _read_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counters.count_membership_changes(
        read_table(spark, data_dir, MEMBERSHIP_LOG)
    )


def playlist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlists added, deleted or renamed between consecutive snapshot days."""
    return compare.diff_playlists(
        *_read_diff_inputs(spark, data_dir, PLAYLIST_SNAPSHOTS)
    )


def playlists_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlists added since the baseline."""
    return playlist_diff(spark, data_dir).filter(is_change_type(ADD))


def playlists_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlists deleted since the baseline."""
    return playlist_diff(spark, data_dir).filter(is_change_type(DEL))


def playlists_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlists renamed since the baseline."""
    return playlist_diff(spark, data_dir).filter(is_change_type(CHG))


def song_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song additions, deletions, renames and availability changes between consecutive snapshot days."""
    return compare.song_diff(*_read_diff_inputs(spark, data_dir, SONG_SNAPSHOTS))


def songs_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs added since the baseline."""
    return song_diff(spark, data_dir).filter(is_change_type(ADD))


def songs_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs removed from all of an account's playlists."""
    return song_diff(spark, data_dir).filter(is_change_type(DEL))


def songs_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs whose name or availability changed since the baseline."""
    return song_diff(spark, data_dir).filter(is_change_type(CHG))


def membership_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs added to or removed from playlists between consecutive snapshot days."""
    return compare.membership_diff(
        *_read_diff_inputs(spark, data_dir, MEMBERSHIP_SNAPSHOTS)
    )


def memberships_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs added to playlists."""
    return membership_diff(spark, data_dir).filter(is_change_type(ADD))


def memberships_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs removed from playlists."""
    return membership_diff(spark, data_dir).filter(is_change_type(DEL))


def playlist_field_changes(
    spark: SparkSession,
    data_dir: str,
    tracked: Sequence[str] = PLAYLIST_SNAPSHOTS.values,
) -> DataFrame:
    """Return changes to the tracked playlist columns, one row per changed field."""
    return compare.diff_playlist_fields(
        *_read_diff_inputs(spark, data_dir, PLAYLIST_SNAPSHOTS), tracked
    )


def added_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs added per playlist and snapshot day."""
    playlists = read_table(spark, data_dir, PLAYLIST_SNAPSHOTS)
    return counters.get_counts_with_names(
        _read_snapshot_days(spark, data_dir),
        membership_diff(spark, data_dir),
        playlists,
        ADD,
    )


def deleted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs removed per playlist and snapshot day, including deleted playlists."""
    playlists = read_table(spark, data_dir, PLAYLIST_SNAPSHOTS)
    return counters.get_counts_with_names(
        _read_snapshot_days(spark, data_dir),
        membership_diff(spark, data_dir),
        playlists,
        DEL,
    )


def propagate_song_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song renames, takedowns and restorations for every playlist that contains the affected songs."""
    days = _read_snapshot_days(spark, data_dir)
    snapshots = read_snapshots(open_tables(spark, data_dir))
    return compare.propagate_song_changes(
        days, compare.find_song_edits(days, snapshots.songs), snapshots
    )


def playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed playlists per snapshot day, with counts of added and deleted songs. Read-only."""
    tables = open_tables(spark, data_dir)
    snapshots = Snapshots(
        *(read_snapshot_with_account(tables, spec) for spec in SNAPSHOTS)
    )
    return compare.playlist_changes(snapshot_days(tables.read(CAPTURES)), snapshots)


def net_playlist_changes(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the net changes between each account's first and last snapshot in a date range."""
    tables = open_tables(spark, data_dir)
    days = get_first_to_last_comparisons(
        dates.select(tables.read(CAPTURES), "snapshot_date")
    )
    changes = compare.playlist_changes(
        days,
        read_snapshots(
            tables, collect_distinct_dates(days, "snapshot_date", "baseline_date")
        ),
    )
    return lookup_join(
        changes, days.select("account_id", "baseline_date"), "account_id"
    )


def playlist_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlists whose song order changed between consecutive fetch days. Snapshots do not record order."""
    tables = open_tables(spark, data_dir)
    finished_runs = get_finished_runs(tables.read(FETCH_RUNS), tables.read(ACCOUNTS))
    return ordering.find_reordered_playlists(
        finished_runs, parse_responses(read_responses(tables))
    )


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the membership log's counts to the playlist log schema, using its default change type."""
    return counters.counts_to_log_rows(
        _read_membership_counts(spark, data_dir),
        read_table(spark, data_dir, PLAYLIST_CATALOG),
    )


def update_matched_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist log with its counters updated from the membership log."""
    return counters.update_counters(
        read_table(spark, data_dir, PLAYLIST_LOG),
        _read_membership_counts(spark, data_dir),
    )


def insert_missing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist log with rows inserted for playlist changes that appear only in the membership log."""
    return insert_missing(
        read_table(spark, data_dir, PLAYLIST_LOG),
        conform_table(spark, data_dir),
        PLAYLIST_LOG.key,
    )


def repair_playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist log with missing old or new names backfilled. Read-only."""
    return repair.repair_playlist_log(read_table(spark, data_dir, PLAYLIST_LOG))


def repair_song_changes(
    spark: SparkSession, data_dir: str, literal: bool = False
) -> DataFrame:
    """Return the song log with missing old or new names backfilled. Read-only."""
    return repair.repair_song_log(read_table(spark, data_dir, SONG_LOG), literal)


def customer_part_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same diff to sales data: the parts each customer started and stopped buying, year over year."""
    tables = Folder(spark, data_dir)
    orders = spark.read.parquet(tables.path("orders")).select(
        col("o_orderkey").alias("orderkey"),
        col("o_custkey").alias("custkey"),
        year("o_orderdate").alias("snapshot_year"),
    )
    line_items = spark.read.parquet(tables.path("lineitem")).select(
        col("l_orderkey").alias("orderkey"), "l_partkey"
    )
    changes = compare_periods(
        lookup_join(line_items, orders, "orderkey"),
        parent="custkey",
        child="l_partkey",
        period="snapshot_year",
    )
    return changes.withColumnsRenamed(
        {"links_added": "parts_added", "links_deleted": "parts_deleted"}
    )
