"""Maintain each account's current and baseline snapshots in dedicated tables, so reads avoid scanning the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_if, lit, struct, when

from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    union_by_name,
)
from trackdelta.plans.captures.days import slots
from trackdelta.schemas import SLOT_TABLES, SLOTS, SNAPSHOTS, TableSpec
from trackdelta.session import parallel_map
from trackdelta.sources.partitions import account_bucket
from trackdelta.sources.scratch import materialise_with_metrics, temporary_tables
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Tables

_CAPTURE_COLUMNS = ["capture_id", "account_id", "snapshot_date"]


def stage_rotation(store: Store, source: Tables, captures: DataFrame) -> None:
    """Apply captures without committing. A capture for a new date moves current to baseline; a rerun replaces current.

    Moving a snapshot between slots only updates its entry in ``slots``. Rows of added captures are appended. Only the
    date and account bucket partitions of evicted captures are rewritten, without shuffling other accounts' rows in them.
    """
    store.create([SLOTS, *SLOT_TABLES.values()])
    existing_slots = store.read(SLOTS)
    existing_captures = apply_bloom_filter(
        existing_slots, captures, "account_id"
    ).select(*_CAPTURE_COLUMNS, lit(True).alias("held"))
    is_added = F.col("held").isNull()
    is_evicted = F.col("slot").isNull()

    def collect_partitions(condition: Column) -> Column:
        return struct(
            *(
                collect_set(when(condition, col))
                for col in (F.col("snapshot_date"), account_bucket())
            )
        )

    slot_changes, metrics = materialise_with_metrics(
        slots(union_by_name([existing_captures, captures])).join(
            existing_captures, _CAPTURE_COLUMNS, "full"
        ),
        count=count("*"),
        n_entering=count_if(is_added),
        n_leaving=count_if(is_evicted),
        entered=collect_partitions(is_added),
        left=collect_partitions(is_evicted),
    )
    added_captures, evicted_captures, affected_captures = (
        broadcast_if_small(
            slot_changes.filter(condition).select(*_CAPTURE_COLUMNS), metrics[count_key]
        )
        for condition, count_key in (
            (is_added, "n_entering"),
            (is_evicted, "n_leaving"),
            ("true", "count"),
        )
    )

    def rotate_table(spec: TableSpec) -> None:
        if spec is SLOTS:
            store.replace(
                SLOTS,
                union_by_name(
                    [
                        lookup_join(
                            existing_slots, affected_captures, "capture_id", "anti"
                        ),
                        slot_changes.filter(~is_evicted),
                    ]
                ),
            )
            return
        if all(metrics["left"]):
            retained_rows = lookup_join(
                store.read(SLOT_TABLES[spec], *metrics["left"]),
                evicted_captures,
                "capture_id",
                "anti",
            )
            store.replace(
                SLOT_TABLES[spec],
                retained_rows,
                *metrics["left"],
                rebalance=metrics["n_leaving"] > BROADCAST_ROWS,
            )
        added_rows = lookup_join(
            source.read(spec, *metrics["entered"]), added_captures, "capture_id"
        )
        if isinstance(source, Store):
            # Rows read from a store are already deduplicated and partitioned.
            store.replace(
                SLOT_TABLES[spec],
                added_rows,
                dates=(),
                rebalance=metrics["n_entering"] > BROADCAST_ROWS,
            )
        else:
            store.append(SLOT_TABLES[spec], added_rows.distinct())

    if all(metrics["entered"]):
        parallel_map(store.spark, (*SNAPSHOTS, SLOTS), rotate_table)


def rotate(store: Store, source: Tables, captures: DataFrame) -> None:
    """Rotate and commit a store that holds only two snapshots per account, for monitors that do not need history."""
    with temporary_tables(store.spark):
        stage_rotation(store, source, captures)
        store.commit()


def count_rows_per_slot(store: Store) -> DataFrame:
    """Return the playlist, song and membership counts for each occupied slot."""
    count_cols = ("n_playlists", "n_songs", "n_memberships")
    tables = zip(SLOT_TABLES.values(), count_cols)
    tagged_rows = union_by_name(
        store.read(spec).select("capture_id", lit(True).alias(name))
        for spec, name in tables
    )
    counts = tagged_rows.groupBy("capture_id").agg(
        *(count(name).alias(name) for name in count_cols)
    )
    return (
        store.read(SLOTS)
        .join(counts, "capture_id", "left")
        .fillna(0, count_cols)
        .select(*SLOTS.columns, *count_cols)
    )
