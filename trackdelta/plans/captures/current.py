"""Read recent snapshots from the current and baseline tables where available, to avoid scanning the history."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    size,
    struct,
)

from trackdelta.operators.bloom import prefilter_by_keys, apply_bloom_filter
from trackdelta.operators.joins import lookup_join
from trackdelta.plans.captures.days import (
    CURRENT,
    get_latest_captures,
    get_rows_for_captures,
    slots,
)
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_SNAPSHOTS,
    SLOT_TABLES,
    SLOTS,
    SONG_CATALOG,
    SONG_SNAPSHOTS,
    TableSpec,
)
from trackdelta.sources.partitions import Buckets, Dates, account_bucket
from trackdelta.sources.scratch import materialise, materialise_with_metrics
from trackdelta.sources.store import Store
from trackdelta.sources.tables import (
    Folder,
    Tables,
    collect_distinct_dates,
    read_snapshot_with_account,
)


class SnapshotReader:
    """Reads all rows of the captures in ``captures_df``, whose accounts are in ``buckets``, and possibly a few others.

    A date is read from the current and baseline tables if they hold all of its requested captures, and otherwise from
    the history. A long-inactive account therefore does not pull in every other account's rows for its last date. Rows
    of other captures in the same files are filtered at the scan. ``extent``, if known, comes from :meth:`measures`.
    """

    def __init__(
        self,
        tables: Tables,
        captures_df: DataFrame,
        buckets: Buckets,
        extent: Row | None = None,
    ):
        self._history = tables
        self._wanted = captures_df
        self._buckets = buckets
        self._extent = extent
        self._from_history = None
        # Read the last committed version of the slots, since the job may be rotating them concurrently.
        self._slots = (
            Store(tables.spark, tables.root, tables.version)
            if isinstance(tables, Store)
            else tables
        )
        if self._slots.has(SLOTS):
            not_in_slots_df = captures_df.join(
                self._narrowed(self._slots.read(SLOTS)), "capture_id", "anti"
            )
            self._from_history = collect_distinct_dates(
                not_in_slots_df, "snapshot_date"
            )

    @staticmethod
    def measures(*extra_id_cols: str) -> dict[str, Column]:
        """Return the aggregates that compute ``buckets`` and ``extent`` for rows with one or more capture id columns."""
        ids = array("capture_id", *extra_id_cols)
        id_bounds = F.min(array_min(ids)).alias("first"), F.max(array_max(ids)).alias(
            "last"
        )
        return dict(
            buckets=collect_set(account_bucket()),
            extent=struct(F.sum(size(ids)).alias("size"), *id_bounds),
        )

    def read(self, spec: TableSpec, dates: Dates) -> DataFrame:
        """Read the rows for ``dates``, with the same schema as :func:`read_snapshot_with_account`."""
        if self._from_history is None:
            return self._narrowed(
                read_snapshot_with_account(self._history, spec, dates, self._buckets)
            )
        recent_df = self._slots.read(
            SLOT_TABLES[spec], set(dates) - self._from_history, self._buckets
        )
        history_df = read_snapshot_with_account(
            self._history, spec, set(dates) & self._from_history, self._buckets
        )
        return self._narrowed(recent_df.unionByName(history_df))

    def _narrowed(self, df: DataFrame) -> DataFrame:
        if self._extent is None:
            return prefilter_by_keys(df, self._wanted, "capture_id", None)
        # A plain folder has no date partitions to prune, but its scan can skip row groups by id range.
        in_range = col("capture_id").between(self._extent.first, self._extent.last)
        return prefilter_by_keys(
            df.filter(in_range), self._wanted, "capture_id", self._extent.size
        )


class ComparedDays(NamedTuple):
    """Materialised rows of :func:`snapshot_days`, with their metrics and a reader scoped to their snapshots."""

    days: DataFrame
    n_days: int
    dates: Dates
    baseline_dates: Dates
    buckets: Buckets
    reader: SnapshotReader

    def both_sides(self, spec: TableSpec) -> DataFrame:
        return self.reader.read(spec, {*self.dates, *self.baseline_dates})


def prepare_compared_days(tables: Tables, days_df: DataFrame) -> ComparedDays:
    days_df, metrics = materialise_with_metrics(
        days_df,
        **SnapshotReader.measures("baseline_capture_id"),
        n_days=count("*"),
        dates=collect_set("snapshot_date"),
        baseline_dates=collect_set("baseline_date"),
    )
    captures_df = days_df.select("capture_id", "snapshot_date").union(
        days_df.select("baseline_capture_id", "baseline_date")
    )
    reader = SnapshotReader(
        tables, captures_df, metrics["buckets"], metrics.pop("extent")
    )
    return ComparedDays(days_df, reader=reader, **metrics)


def _resolve_latest_snapshots(
    tables: Tables,
) -> tuple[DataFrame, Callable[[TableSpec], DataFrame]]:
    """Return the latest captures and a function that reads a superset of their snapshot rows, pruned where possible."""
    has_slots = tables.has(SLOTS)
    if isinstance(tables, Folder) and not has_slots:
        return get_latest_captures(tables.read(CAPTURES)), tables.read
    current_df = (
        tables.read(SLOTS) if has_slots else slots(tables.read(CAPTURES))
    ).filter(col("slot") == CURRENT)
    dates = collect_distinct_dates(current_df, "snapshot_date")

    def read_snapshot(spec: TableSpec) -> DataFrame:
        return tables.read(SLOT_TABLES[spec] if has_slots else spec, dates).select(
            *spec.columns
        )

    return current_df.select("account_id", "capture_id"), read_snapshot


def read_current_rows(tables: Tables, spec: TableSpec) -> DataFrame:
    """Read a snapshot table's rows for the latest captures, with their ``account_id``. Duplicates are preserved."""
    latest_df, read_snapshot = _resolve_latest_snapshots(tables)
    return get_rows_for_captures(read_snapshot(spec), latest_df)


def read_current_songs(tables: Tables) -> DataFrame:
    """Read the current ``account_id``, ``sid``, ``name`` and ``available``, one row per account and song."""
    return (
        read_current_rows(tables, SONG_SNAPSHOTS)
        .select(*SONG_CATALOG.columns)
        .distinct()
    )


def join_current_playlists(tables: Tables, songs_df: DataFrame) -> DataFrame:
    """Join ``songs_df`` to the listed playlists that currently contain each song, adding ``pid`` and ``subscribed``.

    ``songs_df`` must have ``account_id`` and ``sid`` columns, and at most one row per account, song and day.
    """
    latest_df, read_snapshot = _resolve_latest_snapshots(tables)
    requested_df = materialise(lookup_join(songs_df, latest_df, "account_id"))
    join_keys = ["capture_id", "sid"]
    # The Bloom filter drops the memberships of other songs at the scan, however many songs are requested.
    memberships_df = lookup_join(
        apply_bloom_filter(
            read_snapshot(MEMBERSHIP_SNAPSHOTS), requested_df, join_keys
        ),
        requested_df,
        join_keys,
    ).distinct()
    playlists_df = get_rows_for_captures(
        read_snapshot(PLAYLIST_SNAPSHOTS), latest_df
    ).select("capture_id", "pid", "subscribed")
    return lookup_join(
        memberships_df, playlists_df.distinct(), ["capture_id", "pid"]
    ).select(*songs_df.columns, "pid", "subscribed")
