"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from trackdelta.session import get_shuffle_partitions

TILE_ROWS = 1024

# Broadcasting this many narrow rows takes a few tens of megabytes.
BROADCAST_ROWS = 1_000_000

_lookup_counter = count()

Transform = Callable[[DataFrame], DataFrame]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``df`` if its exact ``row_count`` is small, to avoid shuffling the other side. Assumes narrow rows."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def broadcast_by_count(df: DataFrame, entries_df: DataFrame | None = None) -> DataFrame:
    """Apply :func:`broadcast_if_small` using the row count of ``df``, or of ``entries_df`` (its array elements).

    Spark's own threshold is reached long before broadcasting a narrow table costs as much as shuffling a hundred
    times more rows on the other side. No hint is added if the session has automatic broadcast joins disabled.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    return broadcast_if_small(df, (df if entries_df is None else entries_df).count())


def broadcast_or_shuffle_hash(df: DataFrame) -> DataFrame:
    """Apply :func:`broadcast_by_count`, falling back to a shuffle hash join hint so that neither side is sorted."""
    maybe_broadcast_df = broadcast_by_count(df)
    return df.hint("shuffle_hash") if maybe_broadcast_df is df else maybe_broadcast_df


def validate_join_keys(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return ``on`` as a list after checking that the key types match, so that equal keys have equal hashes."""
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides: {mismatched}"
        )
    return keys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` with few rows per key.

    Spark broadcasts a side that it measures to be small. Otherwise adaptive query execution (AQE) splits a skewed key
    across tasks, but only if neither of the join's shuffles is shared with an upstream or downstream aggregation,
    window or join on the same key. Also joining on a hash of the key, with a new seed for each lookup, gives the join
    a partitioning that no adjacent operator shares, so the split is always possible.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; ``where`` is an additional join condition.
    """
    keys = validate_join_keys(df, lookup_df, on)
    key_aliases = {key: f"_table_{key}" for key in keys}
    left_keys = [f"`{key}`" for key in keys]
    right_keys = [f"`{key}`" for key in key_aliases.values()]
    # A string seed is not inlined in the generated code, so Spark can reuse that code across passes.
    seed = f"'{next(_lookup_counter)}'"
    hashes = [
        f"xxhash64({seed}, {', '.join(side_keys)})"
        for side_keys in (left_keys, right_keys)
    ]
    condition = expr(
        " AND ".join(
            f"{left} = {right}" for left, right in [*zip(left_keys, right_keys), hashes]
        )
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined_df.drop(*key_aliases.values())


def find_common_values(
    pairs_df: DataFrame, left_df: DataFrame, right_df: DataFrame, value_col: str
) -> DataFrame:
    """Return one row per pair and ``value_col`` value that both members of the pair share.

    ``pairs_df`` has two columns. ``left_df`` holds the distinct values of the first and ``right_df`` those of the
    second; all three are read several times. Each pair expands the member with fewer values and probes the other,
    which avoids a row explosion for a member that is in many pairs and has many values.
    """
    left_key, right_key = pairs_df.columns
    values_by_key, sized_df = {
        left_key: left_df.select(left_key, value_col),
        right_key: right_df.select(right_key, value_col),
    }, pairs_df
    for key, values_df in values_by_key.items():
        sized_df = lookup_join(
            sized_df, values_df.groupBy(key).agg(F.count("*").alias(f"_n_{key}")), key
        )

    def expand_and_probe(key: str, probe_key: str, is_smaller: Column) -> DataFrame:
        expanded_df = lookup_join(sized_df.filter(is_smaller), values_by_key[key], key)
        return lookup_join(
            expanded_df, values_by_key[probe_key], [probe_key, value_col], "semi"
        ).select(left_key, right_key, value_col)

    left_is_smaller = col(f"_n_{left_key}") < col(f"_n_{right_key}")
    return union_by_name(
        [
            expand_and_probe(left_key, right_key, left_is_smaller),
            expand_and_probe(right_key, left_key, ~left_is_smaller),
        ]
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    tile_rows: int = TILE_ROWS,
    unordered: tuple[str, str] | None = None,
    where: Column | None = None,
    widen: tuple[Transform, Transform] = (lambda df: df, lambda df: df),
) -> DataFrame:
    """Perform a many-to-many inner join on a key that may be skewed on both sides.

    Such a key has a small input but a large output, which AQE cannot detect. Its matches are split into tiles of
    about ``tile_rows`` by ``tile_rows``, and the tiles are distributed across all tasks. Each side is read twice.

    For a self-join, ``unordered`` may name the id column of each side. Each pair of distinct rows is then returned
    once, in either order, and mirrored tiles are skipped. ``where`` is an additional join condition, for predicates
    that Spark would not push into the join itself. ``widen`` adds large columns to each side after tile assignment,
    which keeps those columns out of the key counts and their shuffles.
    """
    keys_df = union_by_name(
        [
            left_df.select(on, lit(True).alias("_left")),
            right_df.select(on, lit(False).alias("_left")),
        ]
    )
    skewed_keys_df = (
        keys_df.groupBy(on)
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_rows"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_columns"),
        )
        .filter(greatest("_rows", "_columns") > 1)
    )
    tile_keys = [on, "_rows", "_columns"]
    num_partitions = get_shuffle_partitions(left_df.sparkSession)

    def assign_tiles(
        df: DataFrame,
        hash_cols: Sequence[str],
        salt_axis: str,
        replica_axis: str,
        widen_fn: Transform,
    ) -> DataFrame:
        return (
            lookup_join(df, skewed_keys_df, on, "left")
            .fillna(1, [salt_axis, replica_axis])
            .filter(col(replica_axis) > 0)
            .withColumn(salt_axis, pmod(xxhash64(*hash_cols), col(salt_axis)) + 1)
            .transform(widen_fn)
            .withColumn(replica_axis, explode(sequence(lit(1), replica_axis)))
            .filter("_rows <= _columns" if unordered else "true")
            .repartition(num_partitions, *tile_keys)
        )

    left_df = assign_tiles(
        left_df,
        unordered[:1] if unordered else left_df.columns,
        "_rows",
        "_columns",
        widen[0],
    )
    right_df = assign_tiles(
        right_df,
        unordered[1:] if unordered else right_df.columns,
        "_columns",
        "_rows",
        widen[1],
    )
    key_aliases = {name: f"_right_{name}" for name in tile_keys}
    conditions = [col(name) == col(alias) for name, alias in key_aliases.items()] + (
        [] if where is None else [where]
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(key_aliases), conditions).drop(
        *key_aliases.values()
    )
    if unordered:
        joined_df = joined_df.filter(
            (col("_rows") < col("_columns")) | (col(unordered[0]) < col(unordered[1]))
        )
    return joined_df.drop("_rows", "_columns")
