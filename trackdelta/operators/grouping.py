"""Group and deduplicate rows with small shuffles and task sizes that do not grow with the table."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from trackdelta.operators.bloom import split_by_bloom_filter

ROWS_PER_TASK = 500_000

# Groups with more rows than this are split into subgroups of about this size.
ROWS_PER_SUBGROUP = 1 << 16

VERSIONS_COLUMN = "_versions"


def spread(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` into enough partitions to keep each task small.

    Adaptive query execution sizes tasks by compressed bytes, but the data takes 20 times that space in an aggregation.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, ceil(n_rows / ROWS_PER_TASK)), *keys)


def _split_into_subgroups(
    df: DataFrame, group_col: str, hash_cols: Sequence[str]
) -> tuple[DataFrame, list[str], int]:
    """Salt oversized groups and return the DataFrame, the subgroup key columns and the total row count."""
    group_sizes = df.groupBy(col(group_col).alias("_group")).count()
    n_rows, max_group_size = (
        group_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_group_size <= ROWS_PER_SUBGROUP:
        return df, [group_col], n_rows
    large_groups = group_sizes.select(
        "_group", F.ceil(col("count") / ROWS_PER_SUBGROUP).alias("_n_parts")
    ).filter("_n_parts > 1")
    salt = pmod(xxhash64(*hash_cols), coalesce("_n_parts", lit(1))).alias("_part")
    joined = df.join(
        broadcast(large_groups), col(group_col).eqNullSafe(col("_group")), "left"
    )
    return joined.select(*df.columns, salt), [group_col, "_part"], n_rows


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is unique, without shuffling either.

    Only a four-byte hash per row is shuffled, grouped by the first key column. ``df`` is read several times.
    """
    group_col, *hash_cols = keys
    hashed = df.withColumn("_code", F.hash(*hash_cols))
    salted, subgroup_keys, _ = _split_into_subgroups(
        hashed.select(group_col, "_code"), group_col, ["_code"]
    )
    hash_lists = salted.groupBy(*subgroup_keys).agg(
        sort_array(collect_list("_code")).alias("_codes")
    )
    duplicate_hashes = F.filter("_codes", lambda x, i: x == get("_codes", i + 1))
    candidates, unique = split_by_bloom_filter(
        hashed,
        hash_lists.select(group_col, explode(duplicate_hashes).alias("_code")),
        [group_col, "_code"],
    )
    return candidates.drop("_code"), unique.drop("_code")


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of a table with few duplicate keys. See :func:`split_possible_duplicates`."""
    candidates, unique = split_possible_duplicates(df, keys)
    return unique.union(candidates.distinct())


def merge_versions(
    df: DataFrame, parent_key: str, version_col: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate each parent's rows on ``compare_cols``, collecting their versions into :data:`VERSIONS_COLUMN`.

    Use this when versions are stored in different files, so map-side aggregation merges nothing. Partitioning by
    parent keeps its rows together in the shuffle, which compresses far better than partitioning by the full key.
    ``df`` is read several times.
    """
    salted, subgroup_keys, n_rows = _split_into_subgroups(
        df.select(parent_key, version_col, *compare_cols), parent_key, compare_cols
    )
    merged = (
        spread(salted, subgroup_keys, n_rows)
        .groupBy(*subgroup_keys, *compare_cols)
        .agg(collect_set(version_col).alias(VERSIONS_COLUMN))
    )
    return merged.select(parent_key, *compare_cols, VERSIONS_COLUMN)
