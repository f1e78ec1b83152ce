"""Updates, inserts and upserts as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, max_by, struct

from trackdelta.operators.joins import lookup_join


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls ordered first. Pre-aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_last"))
        .select(*keys, "_last.*")
        .select(*df.columns)
    )


def update_matched(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates_df``. A null keeps the existing value."""
    update_aliases = {
        name: f"_new_{name}" for name in updates_df.columns if name not in keys
    }
    return (
        target_df.join(
            updates_df.withColumnsRenamed(update_aliases), list(keys), "left"
        )
        .withColumns(
            {name: coalesce(alias, name) for name, alias in update_aliases.items()}
        )
        .select(*target_df.columns)
    )


def _join_as_structs(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each side's values packed in a struct. Joins on the plain key, so a bucketed table is not shuffled."""
    values = struct(*(name for name in target_df.columns if name not in keys))
    return target_df.select(*keys, values.alias("_old")).join(
        source_df.select(*keys, values.alias("_new")), list(keys), how
    )


def find_changed_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that need an :func:`upsert`: those that are new or differ from the target."""
    changed_df = _join_as_structs(target_df, source_df, keys, "right").filter(
        "_old IS DISTINCT FROM _new"
    )
    return changed_df.select(*keys, "_new.*").select(*target_df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the source rows, fully replacing target rows with the same key. Keys must be unique on both sides."""
    merged_df = _join_as_structs(target_df, source_df, keys, "full").withColumn(
        "_new", coalesce("_new", "_old")
    )
    return merged_df.select(*keys, "_new.*").select(*target_df.columns)


def find_missing_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source_df.join(target_df.select(*keys), list(keys), "anti").select(
        *target_df.columns
    )


def insert_missing(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the source rows whose key is not in the target; existing rows are never overwritten."""
    return target_df.unionByName(find_missing_rows(target_df, source_df, keys))


def replace_groups(
    target_df: DataFrame, groups_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Delete the rows matching the distinct keys in ``groups_df`` and append ``source_df``. A group may end up empty."""
    return lookup_join(target_df, groups_df, groups_df.columns, "anti").unionByName(
        source_df, allowMissingColumns=True
    )
