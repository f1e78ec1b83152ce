"""Create a store and load existing data into it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trackdelta.jobs.rotation import stage_rotation
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.constraints import find_null_violations
from trackdelta.operators.grouping import drop_duplicate_rows
from trackdelta.operators.joins import broadcast_by_count, lookup_join, union_by_name
from trackdelta.plans.captures.days import (
    split_into_date_batches,
    get_rows_for_captures,
)
from trackdelta.schemas import ACCOUNTS, CAPTURES, SNAPSHOTS, STORE_TABLES, TableSpec
from trackdelta.session import run_in_parallel
from trackdelta.sources.partitions import MAX_BUCKETS
from trackdelta.sources.scratch import temporary_tables
from trackdelta.sources.store import KEY_BUCKETS, N_BUCKETS, Store
from trackdelta.sources.tables import Tables

# With fewer accounts than this, a bucket is not worth a separate partition directory for every date.
_ACCOUNTS_PER_BUCKET = 10_000

# A catalog merge runs one task per key bucket, and each task writes a file to every account bucket.
_ACCOUNTS_PER_KEY_BUCKET = 2_000
_MOST_KEY_BUCKETS = 4096

# Above this many dates, writing one file per task per partition would produce too many files.
_SHORT_HISTORY_DATES = 16

FLAGGED_ROWS = TableSpec(
    "flagged_rows",
    dict(
        table_name="string",
        rule="string",
        capture_id="bigint",
        pid="bigint",
        sid="bigint",
    ),
    key=("table_name", "rule", "capture_id", "pid", "sid"),
)


def _load_snapshots(store: Store, source: Tables, spec: TableSpec) -> None:
    """Write deduplicated rows with their capture's account and date. A short history is copied without a shuffle."""
    df = source.read(spec)
    captures = source.read(CAPTURES).select("capture_id", "account_id", "snapshot_date")
    batches = split_into_date_batches(captures)
    is_long_history = sum(len(batch.dates) for batch in batches) > _SHORT_HISTORY_DATES
    if is_long_history or len(batches) == 1:
        enriched_df = lookup_join(
            drop_duplicate_rows(df, spec.key),
            broadcast_by_count(captures),
            "capture_id",
            "left",
        )
        store.replace(spec, enriched_df, rebalance=is_long_history)
        return
    orphan_ids = df.select("capture_id").distinct().join(captures, "capture_id", "anti")
    store.replace(
        spec,
        lookup_join(
            apply_bloom_filter(df, orphan_ids, "capture_id"),
            captures,
            "capture_id",
            "anti",
        ).distinct(),
    )
    for batch in batches:
        in_range = col("capture_id").between(
            *batch.captures.agg(F.min("capture_id"), F.max("capture_id")).first()
        )
        batch_df = drop_duplicate_rows(
            apply_bloom_filter(df.filter(in_range), batch.captures, "capture_id"),
            spec.key,
        )
        store.replace(
            spec,
            get_rows_for_captures(batch_df, batch.captures),
            dates=(),
            rebalance=False,
        )


def _load_table(store: Store, source: Tables, spec: TableSpec) -> None:
    """Load one table. Only snapshots need deduplication, since the source enforces the other tables' keys."""
    if spec in SNAPSHOTS:
        _load_snapshots(store, source, spec)
    else:
        store.replace(spec, source.read(spec))


def flagged_rows(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the keys of rows that violate a not-null constraint, tagged with their ``table_name``."""
    violations = (
        find_null_violations(df, spec).withColumn("table_name", lit(spec.name))
        for spec, df in tables.items()
    )
    return union_by_name(violations).distinct()


def configure_layout(
    store: Store, accounts: DataFrame | None, n_buckets: int | None = None
) -> None:
    """Record the bucket counts of a new store, derived by default from the number of accounts and cores."""
    if n_buckets is not None and (n_buckets < 1 or MAX_BUCKETS % n_buckets):
        raise ValueError(f"the number of buckets must divide {MAX_BUCKETS}")
    if store.version:
        return
    n_accounts = 0 if accounts is None else accounts.count()
    n_cores = store.spark.sparkContext.defaultParallelism
    store.notes[N_BUCKETS] = n_buckets or min(
        MAX_BUCKETS, 2 ** (n_accounts // (2 * _ACCOUNTS_PER_BUCKET)).bit_length()
    )
    store.notes[KEY_BUCKETS] = min(
        _MOST_KEY_BUCKETS, max(n_cores, n_accounts // _ACCOUNTS_PER_KEY_BUCKET)
    )


def initialise_store(
    store: Store,
    source: Tables,
    specs_to_load: Sequence[TableSpec] = STORE_TABLES,
    n_buckets: int | None = None,
    fill_slots: bool = True,
) -> Store:
    """Create the store's missing tables, and populate those in ``specs_to_load`` from ``source`` where available.

    Existing tables are left unchanged. Rows that violate a not-null constraint are stored and also listed in
    ``flagged_rows``. Snapshot rows with no matching capture are stored with a null date, so comparisons skip them.

    A new store partitions its accounts into ``n_buckets``, derived by default from the account count. ``fill_slots``
    populates the current and baseline tables; it can be disabled if a load follows, since that populates them anyway.
    """
    configure_layout(
        store, source.read(ACCOUNTS) if source.has(ACCOUNTS) else None, n_buckets
    )
    missing_specs = [
        spec for spec in specs_to_load if not store.has(spec) and source.has(spec)
    ]
    writes = [partial(_load_table, store, source, spec) for spec in missing_specs]
    if constrained_tables := {
        spec: source.read(spec) for spec in missing_specs if spec.required
    }:
        writes.append(
            partial(store.append, FLAGGED_ROWS, flagged_rows(constrained_tables))
        )
    with temporary_tables(store.spark):
        run_in_parallel(store.spark, *writes)
        if fill_slots and {CAPTURES, *SNAPSHOTS} <= set(missing_specs):
            stage_rotation(store, store, source.read(CAPTURES))
    store.create([*STORE_TABLES, FLAGGED_ROWS])
    store.commit()
    return store


def summarise_load(store: Store, source: Tables) -> DataFrame:
    """Return per-table counts of stored rows, dropped duplicates and stored rows that violate a constraint."""

    def count_rows(tables: Tables, count_col: str) -> list[DataFrame]:
        return [
            tables.read(spec).agg(
                lit(spec.name).alias("table_name"), count("*").alias(count_col)
            )
            for spec in STORE_TABLES
            if tables.has(spec)
        ]

    flagged_df = (
        store.read(FLAGGED_ROWS)
        .drop("rule")
        .distinct()
        .select("table_name", lit(True).alias("flagged"))
    )
    return (
        union_by_name(
            [*count_rows(store, "stored"), *count_rows(source, "given"), flagged_df]
        )
        .groupBy("table_name")
        .agg(
            F.sum("stored").alias("stored_rows"),
            (F.sum("given") - F.sum("stored")).alias("repeated_rows"),
            count("flagged").alias("flagged_rows"),
        )
    )
