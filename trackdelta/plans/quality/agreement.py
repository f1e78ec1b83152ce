"""Consistency checks across logs, catalogs and snapshots. They return no rows when the data is consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from trackdelta.functions.text import null_if_empty
from trackdelta.operators.diff import diff
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.plans.captures.days import get_latest_days, get_rows_for_captures
from trackdelta.plans.history.memberships import (
    MEMBERSHIP_KEY,
    last_moves,
    get_membership_events,
)
from trackdelta.schemas import (
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_CATALOG,
    SONG_LOG,
    TableSpec,
)
from trackdelta.sources.tables import Tables


def find_unlogged_membership_changes(
    membership_log: DataFrame, captures: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Find additions and deletions missing from the log by diffing its replay against each account's latest snapshot."""
    latest_captures = get_latest_days(captures).select(
        "account_id", "snapshot_date", "capture_id"
    )
    up_to_snapshot = col("change_date") <= col("snapshot_date")
    replayed = last_moves(
        lookup_join(
            get_membership_events(membership_log),
            latest_captures,
            "account_id",
            "semi",
            where=up_to_snapshot,
        )
    )
    return diff(
        replayed.filter("added"),
        get_rows_for_captures(memberships, latest_captures),
        MEMBERSHIP_KEY,
    )


def _find_missing_catalog_keys(
    spec: TableSpec, catalog: DataFrame, log_rows: DataFrame
) -> DataFrame:
    name = coalesce(null_if_empty(col("new_name")), null_if_empty(col("old_name")))
    account_col, entity_col = spec.key
    return (
        lookup_join(log_rows, catalog.select(*spec.key), spec.key, "anti")
        .groupBy(
            lit(spec.name).alias("catalog"), account_col, col(entity_col).alias("id")
        )
        .agg(
            count("*").alias("n_log_rows"),
            F.max("change_date").alias("last_logged"),
            max_by(name, when(name.isNotNull(), col("change_date"))).alias("last_name"),
        )
    )


def find_catalog_gaps(tables: Tables) -> DataFrame:
    """Return logged playlists and songs that have no catalog row, with their last logged name. Reports omit these."""
    song_rows = union_by_name([tables.read(SONG_LOG), tables.read(MEMBERSHIP_LOG)])
    logs_by_catalog = {
        PLAYLIST_CATALOG: tables.read(PLAYLIST_LOG),
        SONG_CATALOG: song_rows,
    }
    return union_by_name(
        _find_missing_catalog_keys(spec, tables.read(spec), log)
        for spec, log in logs_by_catalog.items()
    )
