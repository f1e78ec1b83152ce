"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to maintain.
Adding a shard moves a proportional fraction of the rows into the new shard, and none between existing shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import IntegralType

from trackdelta.operators.ranking import add_row_number
from trackdelta.sources.scratch import materialise

# Multiplier of the 64-bit linear congruential generator used in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Each key takes about ln(``n_shards``) iterations."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (shards[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def compute_shard_id(df: DataFrame, key: str, n_shards: int) -> Column:
    """Compute the 0-based shard id from the ``key`` column.

    Integer keys are used as is, so results match other jump hash implementations. Other types are hashed with
    xxHash64 first. All null keys map to the same shard.
    """
    if not 0 < n_shards < 2**31:
        raise ValueError("n_shards must be a positive 32-bit number")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), n_shards))

    if isinstance(df.schema[key].dataType, IntegralType):
        return jump_hash_udf(coalesce(col(key).cast("bigint"), lit(0)))
    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based position within the shard in key order.

    Slots are numbered over key ranges, so no task sorts a whole shard. Rows with the same key share a shard and get
    adjacent slots in arbitrary order. Existing ``shard`` and ``slot`` columns are overwritten. Empty input yields an
    empty result.
    """
    sharded = df.select(
        compute_shard_id(df, key, n_shards).alias("shard"), struct("*").alias("row")
    )
    numbered = add_row_number(
        materialise(sharded), ["shard"], [col("row")[key]], "place"
    )
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def find_moved_rows(
    df: DataFrame, key: str, n_shards: int, new_n_shards: int
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with their ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": compute_shard_id(df, key, n_shards),
        "new_shard": compute_shard_id(df, key, new_n_shards),
    }
    return df.withColumns(shard_columns).filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, key: str, n_shards: int, output_path: str) -> None:
    """Write Parquet to ``output_path/shard=N``. A shard may span several files, whose names sort in slot order.

    Empty shards get no partition directory, so empty input leaves ``output_path`` empty.
    """
    sharded = df.withColumn("shard", compute_shard_id(df, key, n_shards))
    ordered = sharded.repartitionByRange("shard", key).sortWithinPartitions(
        "shard", key
    )
    ordered.write.partitionBy("shard").parquet(output_path)
