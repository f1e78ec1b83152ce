"""Select snapshots and baselines from the capture log.

An account's *snapshot* for a date is its capture with the highest id on that date. Its *baseline* is the snapshot of
the account's previous captured date, however long ago. Per-account windows run on one row per day, so their size is
bounded by the number of days regardless of how often the account was captured.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from trackdelta.functions.dates import (
    ALL_DATES,
    zone_or_utc,
    max_date_subquery,
    to_local_date,
    local_time,
)
from trackdelta.operators import joins
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import broadcast_by_count, lookup_join
from trackdelta.operators.ranking import top_k

CURRENT, BASELINE = "current", "baseline"


def _account_date_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("snapshot_date")


def with_local_time(runs_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Derive ``snapshot_date`` and ``local_time`` from ``captured_at`` in the account's time zone (default UTC)."""
    zones_df = accounts_df.select(
        "account_id", zone_or_utc(col("time_zone")).alias("zone")
    )
    captured_at = col("captured_at")
    zone = coalesce("zone", lit("UTC"))
    return (
        lookup_join(runs_df, zones_df, "account_id", "left")
        .withColumns(
            {
                "snapshot_date": to_local_date(captured_at, zone),
                "local_time": local_time(captured_at, zone),
            }
        )
        .drop("zone")
    )


def get_finished_runs(fetch_runs_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return the deduplicated successful runs as captures, dated by their local start date."""
    successful_df = fetch_runs_df.filter(col("exit_code") == 0)
    runs_df = successful_df.select(
        "capture_id", "account_id", col("started_at").alias("captured_at")
    ).distinct()
    return with_local_time(runs_df, accounts_df)


def select_daily_snapshots(captures_df: DataFrame) -> DataFrame:
    """Return the highest ``capture_id`` per ``account_id`` and ``snapshot_date``."""
    return captures_df.groupBy("account_id", "snapshot_date").agg(
        F.max("capture_id").alias("capture_id")
    )


def snapshot_days(captures_df: DataFrame) -> DataFrame:
    """Return the daily snapshots with ``baseline_date`` and ``baseline_capture_id``, null on an account's first day."""
    return select_daily_snapshots(captures_df).withColumns(
        {
            "baseline_date": lag("snapshot_date").over(_account_date_window()),
            "baseline_capture_id": lag("capture_id").over(_account_date_window()),
        }
    )


def get_latest_days(captures_df: DataFrame) -> DataFrame:
    """Return the latest row of :func:`snapshot_days` for each account."""
    is_latest = lead("snapshot_date").over(_account_date_window()).isNull()
    return (
        snapshot_days(captures_df)
        .withColumn("is_newest", is_latest)
        .filter("is_newest")
        .drop("is_newest")
    )


def get_first_to_last_comparisons(captures_df: DataFrame) -> DataFrame:
    """Like :func:`get_latest_days`, but with the first snapshot as the baseline. Omits accounts with only one day."""
    snapshot = struct("snapshot_date", "capture_id")
    return (
        select_daily_snapshots(captures_df)
        .groupBy("account_id")
        .agg(F.max(snapshot).alias("last"), F.min(snapshot).alias("first"))
        .filter(col("first") < col("last"))
        .select(
            "account_id",
            "last.*",
            col("first.snapshot_date").alias("baseline_date"),
            col("first.capture_id").alias("baseline_capture_id"),
        )
    )


def find_affected_days(logged_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`snapshot_days` whose snapshot or baseline capture is in ``incoming_df``.

    These are the days to recompute: a capture's own day, and the next captured day if it arrived late or is a rerun.
    Accounts with no incoming captures are filtered at the scan of ``logged_df``, before any shuffle or window.
    """
    columns = ["account_id", "snapshot_date", "capture_id"]
    logged_df = apply_bloom_filter(logged_df, incoming_df, "account_id")
    combined_df = logged_df.select(*columns, lit(False).alias("arrived")).union(
        incoming_df.select(*columns, lit(True))
    )
    return (
        combined_df.groupBy("account_id", "snapshot_date")
        .agg(
            F.max("capture_id").alias("capture_id"),
            max_by("arrived", "capture_id").alias("arrived"),
        )
        .select(
            *columns,
            lag("snapshot_date").over(_account_date_window()).alias("baseline_date"),
            lag("capture_id").over(_account_date_window()).alias("baseline_capture_id"),
            (col("arrived") | lag("arrived").over(_account_date_window())).alias(
                "affected"
            ),
        )
        .filter("affected")
        .drop("affected")
    )


def get_latest_captures(captures_df: DataFrame) -> DataFrame:
    """Return each ``account_id`` with the ``capture_id`` of its latest snapshot."""
    latest = F.max(struct("snapshot_date", "capture_id"))
    return captures_df.groupBy("account_id").agg(
        latest["capture_id"].alias("capture_id")
    )


def get_rows_for_captures(snapshot_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Return the snapshot rows of the given captures, joined with the capture columns."""
    return lookup_join(snapshot_df, broadcast_by_count(captures_df), "capture_id")


class DateBatch(NamedTuple):
    """A batch of captures covering a set of dates."""

    dates: set[date | None]
    captures: DataFrame
    is_few: bool
    """Whether the batch is small enough to broadcast. If not, it covers a single date."""


def split_into_date_batches(captures_df: DataFrame) -> list[DateBatch]:
    """Split ``captures_df`` by date into as few broadcastable batches as possible, to avoid shuffling snapshot rows.

    Always returns at least one batch, which may be empty. Collects one row per date to the driver.
    """
    date_col = col("snapshot_date")
    batches = [Counter()]
    for snapshot_date, count in sorted(
        captures_df.groupBy(date_col).count().collect(),
        key=lambda row: row[0] or date.min,
    ):
        if batches[-1] and batches[-1].total() + count > joins.BROADCAST_ROWS:
            batches.append(Counter())
        batches[-1][snapshot_date] = count

    def filter_by_dates(dates: set[date | None]) -> DataFrame:
        in_dates = date_col.isin(sorted(dates - {None})) | (
            date_col.isNull() & lit(None in dates)
        )
        return captures_df if len(batches) == 1 else captures_df.filter(in_dates)

    return [
        DateBatch(
            set(batch),
            filter_by_dates(set(batch)),
            batch.total() <= joins.BROADCAST_ROWS,
        )
        for batch in batches
    ]


def slots(captures_df: DataFrame) -> DataFrame:
    """Return each account's two latest snapshots for its next comparison, with ``slot`` set to current or baseline."""
    latest_two_df = top_k(
        select_daily_snapshots(captures_df), ["account_id"], [desc("snapshot_date")], 2
    )
    slot = when(col("place") == 1, CURRENT).otherwise(BASELINE)
    return latest_two_df.select(
        "account_id", slot.alias("slot"), "capture_id", "snapshot_date"
    )


def with_late_flag(captures_df: DataFrame) -> DataFrame:
    """Add a ``late`` flag, true if the account had already logged a later date when the capture arrived."""
    following_days = _account_date_window().rowsBetween(1, Window.unboundedFollowing)
    cutoffs_df = (
        captures_df.groupBy("account_id", "snapshot_date")
        .agg(F.min("logged_at").alias("first_logged"))
        .select(
            "account_id",
            "snapshot_date",
            F.min("first_logged").over(following_days).alias("overtaken_at"),
        )
    )
    is_late = coalesce(col("overtaken_at") < col("logged_at"), lit(False))
    return (
        lookup_join(captures_df, cutoffs_df, ["account_id", "snapshot_date"])
        .withColumn("late", is_late)
        .drop("overtaken_at")
    )


def build_capture_calendar(accounts_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Return one row per account and calendar day, with its captures and the baseline a run on that day would use."""
    daily_df = captures_df.groupBy("account_id", "snapshot_date").agg(
        F.count("*").alias("n_captures"), F.max("capture_id").alias("capture_id")
    )
    was_captured = col("capture_id").isNotNull()
    preceding_days = _account_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        ALL_DATES.each_day(
            accounts_df.select("account_id"), captures_df, "snapshot_date"
        )
        .join(daily_df, ["account_id", "snapshot_date"], "left")
        .select(
            "account_id",
            "snapshot_date",
            coalesce("n_captures", lit(0)).alias("n_captures"),
            was_captured.alias("already_captured"),
            "capture_id",
            F.max(when(was_captured, col("snapshot_date")))
            .over(preceding_days)
            .alias("baseline_date"),
            last("capture_id", ignorenulls=True)
            .over(preceding_days)
            .alias("baseline_capture_id"),
        )
    )


def compute_freshness(accounts_df: DataFrame, captures_df: DataFrame) -> DataFrame:
    """Compute freshness metrics per account: captured days, longest gap, lag, reruns and late arrivals."""
    daily_df = (
        with_late_flag(captures_df)
        .groupBy("account_id", "snapshot_date")
        .agg((F.count("*") - 1).alias("reruns"), count_if("late").alias("late"))
        .withColumn(
            "skipped",
            datediff("snapshot_date", lag("snapshot_date").over(_account_date_window()))
            - 1,
        )
    )
    account_stats_df = daily_df.groupBy("account_id").agg(
        F.count("*").alias("n_days"),
        F.sum("reruns").alias("n_reruns"),
        F.sum("late").alias("n_late"),
        F.max("skipped").alias("longest_gap"),
        F.max("snapshot_date").alias("last_date"),
    )
    return (
        accounts_df.select("account_id")
        .join(account_stats_df, "account_id", "left")
        .fillna(0, ["n_days", "n_reruns", "n_late"])
        .withColumn(
            "days_behind",
            datediff(max_date_subquery(captures_df, "snapshot_date"), "last_date"),
        )
    )
