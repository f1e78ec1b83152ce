"""A runtime Bloom filter that prefilters a large table at scan time, before a join shuffles it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from trackdelta.operators import joins

# Each block has four 64-bit words, and a key sets one bit in each. With this many blocks the broadcast filter is at
# most about 80 MB, with a 2% false positive rate at 30 million keys.
DEFAULT_NUM_BLOCKS = 1 << 20
_WORDS, _BITS_PER_CHOICE = 4, 6


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    on: str | Sequence[str],
    n_blocks: int = DEFAULT_NUM_BLOCKS,
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The filter is a table of non-empty blocks, built at query time. It is small when there are few keys and never
    exceeds ``n_blocks`` rows, so it can always be broadcast: too many keys only raise the false positive rate.
    Spark's built-in runtime filters cover one column each, and only apply when ``keys_df`` is small enough to
    broadcast anyway.
    """
    return df.join(*_build_bloom_filter(df, keys_df, on, n_blocks), "semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`apply_bloom_filter` and rows whose key is definitely not in ``keys_df``."""
    blocks, might_contain = _build_bloom_filter(df, keys_df, on, DEFAULT_NUM_BLOCKS)
    return df.join(blocks, might_contain, "semi"), df.join(
        blocks, might_contain, "anti"
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], n_blocks: int
) -> tuple[DataFrame, Column]:
    key_hash = xxhash64(*joins.validate_join_keys(df, keys_df, on))
    block_index = shiftrightunsigned(key_hash, _WORDS * _BITS_PER_CHOICE) % n_blocks
    positions = (
        shiftright(key_hash, word * _BITS_PER_CHOICE).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    )
    one = lit(1).cast("bigint")
    masks = {
        f"_word{word}": call_function("shiftleft", one, position)
        for word, position in enumerate(positions)
    }
    blocks = keys_df.groupBy(block_index.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    return broadcast(blocks), reduce(and_, bit_checks, block_index == col("_block"))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str], n_keys: int | None
) -> DataFrame:
    """Filter with a broadcast semi join if ``keys_df`` is known to be small, otherwise with :func:`apply_bloom_filter`."""
    if n_keys is None or n_keys > joins.BROADCAST_ROWS:
        return apply_bloom_filter(df, keys_df, on)
    join_keys = joins.validate_join_keys(df, keys_df, on)
    return df.join(broadcast(keys_df.select(*join_keys)), join_keys, "semi").select(
        *df.columns
    )
