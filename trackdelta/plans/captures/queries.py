"""Queries on the capture log and the snapshots selected from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trackdelta.operators.grouping import spread
from trackdelta.operators.joins import union_by_name
from trackdelta.plans.captures import days
from trackdelta.schemas import CAPTURES, MEMBERSHIP_SNAPSHOTS, SNAPSHOTS
from trackdelta.sources.tables import Tables, open_tables, read_accounts

_SNAPSHOT_FIELDS = (
    "pid",
    "sid",
    "name",
    "subscribed",
    "track_count",
    "cover_url",
    "available",
)


def capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture count, selected capture and baseline for each account and calendar day."""
    tables = open_tables(spark, data_dir)
    return days.build_capture_calendar(read_accounts(tables), tables.read(CAPTURES))


def capture_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's lag behind the latest capture overall, its longest gap, reruns and late arrivals."""
    tables = open_tables(spark, data_dir)
    return days.compute_freshness(read_accounts(tables), tables.read(CAPTURES))


def _union_snapshot_tables(tables: Tables, captures_df: DataFrame) -> DataFrame:
    """Union the playlists, songs and memberships of the distinct captures given, tagged with their ``table_name``."""
    union_df = union_by_name(
        tables.read(spec).withColumn("table_name", lit(spec.name)) for spec in SNAPSHOTS
    )
    deduplicated_df = spread(
        union_df, MEMBERSHIP_SNAPSHOTS.key, union_df.count()
    ).distinct()
    return days.get_rows_for_captures(deduplicated_df, captures_df).select(
        "table_name", *captures_df.columns, *_SNAPSHOT_FIELDS
    )


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each captured day, return the playlists, songs and memberships of the account's previous captured day."""
    tables = open_tables(spark, data_dir)
    baselines_df = days.snapshot_days(tables.read(CAPTURES)).select(
        "account_id",
        "snapshot_date",
        "baseline_date",
        col("baseline_capture_id").alias("capture_id"),
    )
    return _union_snapshot_tables(tables, baselines_df)


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of playlists, songs and memberships, keeping only the latest run per account and day."""
    tables = open_tables(spark, data_dir)
    return _union_snapshot_tables(
        tables, days.select_daily_snapshots(tables.read(CAPTURES))
    )
