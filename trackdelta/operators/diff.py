"""Generic change detection between two versions of keyed data: parents, children and the links between them.

Both versions are unioned into one DataFrame, with the boolean ``is_new`` marking each row's side. The comparison is
an aggregation rather than an outer join, so duplicates collapse before the shuffle, and multiple comparisons can run
at once if the keys include the columns that identify them. Rows with the same side and key must be identical.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    first,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from trackdelta.functions.changes import ADD, CHG, DEL, differs, is_change_type
from trackdelta.operators import grouping
from trackdelta.operators.day_masks import (
    day_to_bitmask,
    truncate_to_month,
    explode_day_mask,
)
from trackdelta.operators.grouping import VERSIONS_COLUMN, spread
from trackdelta.operators.joins import (
    broadcast_by_count,
    broadcast_or_shuffle_hash,
    lookup_join,
    union_by_name,
)
from trackdelta.sources.scratch import materialise


def union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def _presence_flags() -> list[Column]:
    return [bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")]


def _change_type() -> Column:
    return (
        when(~col("in_old"), ADD)
        .when(~col("in_new"), DEL)
        .otherwise(CHG)
        .alias("change_type")
    )


def _old_and_new_columns(
    tracked_cols: Sequence[str], mirrored_cols: Sequence[str]
) -> list[Column]:
    columns = []
    for field in tracked_cols:
        old = col(f"old_{field}")
        new = col(f"new_{field}")
        if field in mirrored_cols:
            old, new = when(col("in_old"), old).otherwise(new), when(
                col("in_new"), new
            ).otherwise(old)
        columns += [old.alias(f"old_{field}"), new.alias(f"new_{field}")]
    return columns


def align_by_key(
    df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, changed or not, with ``in_old``, ``in_new``, and ``old_x`` and ``new_x`` per tracked x."""
    values = [
        first(when(col("is_new") == is_new, col(field)), ignorenulls=True).alias(
            f"{side}_{field}"
        )
        for field in tracked_cols
        for side, is_new in (("old", False), ("new", True))
    ]
    return df.groupBy(*keys).agg(*_presence_flags(), *values)


def _pair_unmatched_rows(
    unmatched: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    mirrored_cols: Sequence[str],
) -> DataFrame:
    """Build change records from the few rows that have no exact match on the other side."""
    if not tracked_cols:
        return unmatched.select(
            *keys, when(col("is_new"), ADD).otherwise(DEL).alias("change_type")
        )
    return align_by_key(unmatched, keys, tracked_cols).select(
        *keys, _change_type(), *_old_and_new_columns(tracked_cols, mirrored_cols)
    )


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str] = (),
    mirrored_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that was added, deleted or changed in a tracked column, with its old and new values.

    Comparison is exact and null-safe. When a key is missing on one side, ``mirrored_cols`` take the value from the
    other side and the remaining columns are null.
    """
    compare_cols = [*keys, *tracked_cols]
    unmatched = align_by_key(
        union_old_and_new(old.select(*compare_cols), new.select(*compare_cols)),
        compare_cols,
    ).filter("in_old != in_new")
    return _pair_unmatched_rows(
        unmatched.select(*compare_cols, col("in_new").alias("is_new")),
        keys,
        tracked_cols,
        mirrored_cols,
    )


def _find_unmatched_across_versions(
    df: DataFrame,
    version_map: DataFrame,
    parent_keys: Sequence[str],
    version_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Find unmatched rows, collapsing duplicates into a version list before joining each parent's comparisons."""
    sides = {"_old": ~col("is_new"), "_new": col("is_new")}
    comparisons = (
        version_map.groupBy(*parent_keys, "change_date")
        .agg(
            *(
                F.max(when(is_side, col(version_col))).alias(side)
                for side, is_side in sides.items()
            )
        )
        .groupBy(*parent_keys)
        .agg(collect_list(struct("change_date", *sides)).alias("_comparisons"))
    )
    merged = (
        df
        if VERSIONS_COLUMN in df.columns
        else df.groupBy(*compare_cols).agg(
            collect_set(version_col).alias(VERSIONS_COLUMN)
        )
    )
    in_old, in_new = (
        array_contains(VERSIONS_COLUMN, col(side)).eqNullSafe(True) for side in sides
    )
    joined = lookup_join(
        merged,
        broadcast_by_count(comparisons, version_map.filter("is_new")),
        parent_keys,
    )
    exploded = joined.select(*compare_cols, VERSIONS_COLUMN, inline("_comparisons"))
    return exploded.filter(in_old != in_new).select(
        *compare_cols, "change_date", in_new.alias("is_new")
    )


def compute_daily_diffs(
    df: DataFrame,
    version_map: DataFrame,
    version_col: str,
    keys: Sequence[str],
    tracked_cols: Sequence[str] = (),
    mirrored_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`diff` over a full version history, labelling each change with its ``change_date``.

    ``version_map`` assigns versions (``version_col``) to the old or new side (``is_new``) of each ``change_date``
    comparison. ``keys`` may come from either DataFrame.

    A version is the new side of one day and the old side of the next, and most of its rows repeat in every version.
    Instead of being copied for each comparison, a row carries one bit per side and day of the month. Identical rows
    OR their bitmasks together, and a row has changed on the days where its old and new bits differ. Input that fits
    in one task is aggregated before the shuffle. Larger input is first repartitioned by key, so a longer history
    produces more tasks rather than larger ones.

    Attaching the parent keys and bitmasks requires a join, which shuffles every row once ``version_map`` is too large
    to broadcast. If ``df`` already has all ``keys``, its rows are instead merged before any shuffle, unless
    :func:`merge_versions` has already merged them.
    """
    parent_keys = [key for key in keys if key in version_map.columns]
    if parent_keys and set(parent_keys) <= set(df.columns):
        unmatched = _find_unmatched_across_versions(
            df, version_map, parent_keys, version_col, [*keys, *tracked_cols]
        )
        return _pair_unmatched_rows(
            unmatched, [*keys, "change_date"], tracked_cols, mirrored_cols
        )
    masks = version_map.groupBy(
        *parent_keys, version_col, truncate_to_month("change_date")
    ).agg(
        bit_or(when(col("is_new"), 0).otherwise(day_to_bitmask("change_date"))).alias(
            "_old_on"
        ),
        bit_or(when(col("is_new"), day_to_bitmask("change_date")).otherwise(0)).alias(
            "_new_on"
        ),
    )
    change_mask = col("_old_on").bitwiseXOR(col("_new_on"))
    with_masks = lookup_join(df, broadcast_or_shuffle_hash(masks), version_col)
    if (n_rows := df.count()) > grouping.ROWS_PER_TASK:
        with_masks = spread(with_masks, keys, n_rows)
    merged = with_masks.groupBy(*keys, *tracked_cols, "month").agg(
        bit_or("_old_on").alias("_old_on"), bit_or("_new_on").alias("_new_on")
    )
    unmatched = explode_day_mask(
        merged.filter(change_mask != 0), change_mask, "change_date", is_new="_new_on"
    )
    return _pair_unmatched_rows(
        unmatched, [*keys, "change_date"], tracked_cols, mirrored_cols
    )


def unpivot_field_changes(
    changes: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a diff's updates into one row per changed tracked ``field``, with old and new values as strings."""
    fields = [
        struct(
            lit(field).alias("field"),
            col(f"old_{field}").cast("string").alias("old_value"),
            col(f"new_{field}").cast("string").alias("new_value"),
            differs(field).alias("differs"),
        )
        for field in tracked_cols
    ]
    return (
        changes.filter(is_change_type(CHG))
        .select(*keys, inline(array(*fields)))
        .filter("differs")
        .drop("differs")
    )


def roll_up_changes(
    parents: DataFrame,
    link_changes: DataFrame,
    child_changes: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return one row per parent that changed directly, gained or lost links, or appears in ``child_changes``.

    ``parents`` holds both sides, marked by ``is_new``; its tracked columns are mirrored. ``links_added`` and child
    changes count only for parents on the new side, and ``links_deleted`` only for parents on the old side.
    """
    change_counts = (
        union_by_name(
            [
                link_changes.select(*keys, "change_type"),
                child_changes.select(*keys, lit(CHG).alias("change_type")),
            ]
        )
        .groupBy(*keys)
        .agg(
            count_if(is_change_type(ADD)).alias("links_added"),
            count_if(is_change_type(DEL)).alias("links_deleted"),
            count_if(is_change_type(CHG)).alias("touches"),
        )
    )
    side_by_counter = {
        "links_added": "in_new",
        "links_deleted": "in_old",
        "touches": "in_new",
    }
    counters = {
        name: coalesce(when(col(side), col(name)), lit(0))
        for name, side in side_by_counter.items()
    }
    change_conditions = [
        col("in_old") != col("in_new"),
        *map(differs, tracked_cols),
        greatest(*counters) > 0,
    ]
    return (
        align_by_key(parents, keys, tracked_cols)
        .join(change_counts, list(keys), "left")
        .withColumns(counters)
        .filter(reduce(or_, change_conditions))
        .select(
            *keys,
            _change_type(),
            *_old_and_new_columns(tracked_cols, tracked_cols),
            "links_added",
            "links_deleted",
        )
    )


def compare_periods(
    links: DataFrame, parent: str, child: str, period: str
) -> DataFrame:
    """Compare each period's (parent, child) links with those of the previous non-empty period.

    Returns ``links_added`` and ``links_deleted`` per period and changed parent. A parent exists only while it has
    links. ``period`` is a calendar unit such as a year or a day, so the list of distinct periods is small.
    """
    links = materialise(links.select(period, parent, child).dropna())
    sorted_periods = links.agg(sort_array(collect_set(period))).scalar()
    next_period = get("_periods", array_position("_periods", col(period)).cast("int"))
    previous_links = (
        links.withColumn("_periods", sorted_periods)
        .select(next_period.alias(period), parent, child)
        .dropna()
    )
    return (
        align_by_key(union_old_and_new(previous_links, links), [period, parent, child])
        .groupBy(period, parent)
        .agg(
            count_if(~col("in_old")).alias("links_added"),
            count_if(~col("in_new")).alias("links_deleted"),
            bool_or("in_old").alias("in_old"),
            bool_or("in_new").alias("in_new"),
        )
        .filter(greatest("links_added", "links_deleted") > 0)
        .select(period, parent, _change_type(), "links_added", "links_deleted")
    )
