"""Catalog history (SCD Type 2): every version of a catalog row, with its validity period.

A version is a catalog row plus its effective ``change_date``. Each day adds versions only for the rows that changed,
so the history stays about the size of the catalog regardless of the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, struct

from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.captures.days import get_rows_for_captures
from trackdelta.plans.catalogs.upsert import catalog_steps
from trackdelta.schemas import TableSpec
from trackdelta.sources.scratch import materialise


def _version_window(spec: TableSpec) -> WindowSpec:
    """Return a window over each key's versions. Partitions are bounded, with at most one row per day."""
    return Window.partitionBy(*spec.key).orderBy("change_date")


def get_daily_writes(applied_captures: DataFrame, captures: DataFrame) -> DataFrame:
    """Like :func:`catalog_writes`, but computed separately for each ``change_date`` of ``applied_captures``."""
    change_date = col("step.snapshot_date").alias("change_date")
    grouped_steps = catalog_steps(applied_captures, captures).groupBy(
        "account_id", "capture_id", "snapshot_date", change_date
    )
    return grouped_steps.agg(F.max("step").alias("step"))


def compute_new_versions(
    spec: TableSpec,
    existing_versions: DataFrame,
    writes: DataFrame,
    snapshot_rows: DataFrame,
) -> DataFrame:
    """Return the new versions produced by ``writes``, the output of :func:`get_daily_writes`.

    All ``existing_versions`` must predate the writes. Most keys are written with the same values every day, so only
    their first write can create a version. Only keys with multiple distinct values are compared day by day.
    """
    rows = snapshot_rows.drop("account_id", "snapshot_date")
    min_change_date = F.min("change_date").alias("change_date")
    first_writes = get_rows_for_captures(
        rows, writes.groupBy("account_id", "capture_id").agg(min_change_date)
    )
    distinct_rows = materialise(
        first_writes.groupBy(*spec.columns).agg(min_change_date)
    )
    changing_keys = distinct_rows.groupBy(*spec.key).count().filter("count > 1")
    daily_rows = apply_bloom_filter(
        get_rows_for_captures(rows, writes.drop("snapshot_date")),
        changing_keys,
        spec.key,
    )
    # distinct_rows has no step, so daily_rows takes precedence for the same key and date.
    candidates = union_by_name(
        [
            existing_versions,
            union_by_name([distinct_rows, daily_rows]).withColumn("is_new", lit(True)),
        ]
    ).repartition(*spec.key)
    latest_per_day = latest_by_key(candidates, [*spec.key, "change_date"], ["step"])
    values = struct(*spec.values)
    is_new = col("is_new") & ~values.eqNullSafe(lag(values).over(_version_window(spec)))
    return (
        latest_per_day.withColumn("is_new", is_new)
        .filter("is_new")
        .select(*spec.columns, "change_date")
    )


def with_validity_period(spec: TableSpec, versions: DataFrame) -> DataFrame:
    """Return each version with ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null for the current one)."""
    valid_to = lead("change_date").over(_version_window(spec))
    return versions.select(
        *spec.columns,
        col("change_date").alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def join_catalog_as_of(
    log: DataFrame,
    spec: TableSpec,
    catalog: DataFrame,
    versions: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Join the catalog's ``fields`` to each log row as of its ``change_date``, dropping unmatched rows.

    Before a key's first version, its row in ``catalog`` applies. Only keys present in the log are shuffled.
    """
    periods = with_validity_period(
        spec, apply_bloom_filter(union_by_name([catalog, versions]), log, spec.key)
    )
    as_of_condition = expr(
        "(valid_from IS NULL OR valid_from <= change_date) AND (valid_to IS NULL OR change_date < valid_to)"
    )
    lookup = periods.select(*spec.key, *fields, "valid_from", "valid_to")
    return lookup_join(log, lookup, spec.key, where=as_of_condition).drop(
        "valid_from", "valid_to"
    )
