"""SimHash fingerprints (Charikar, 2002) in pigeonhole blocks (Manku et al., 2007), as column expressions.

Each bit is a majority vote over feature hashes. If every feature contributed to every bit, a single edit would flip
bits in nearly every block, and only blocks too narrow to distinguish lines would ever match. Instead, each 64-bit
block uses its own small subset of features: those whose hashes follow the block's anchor on a hash ring. An edit then
affects few subsets, and two fingerprints match on a whole block as long as at least one subset is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    when,
)

BLOCK_BITS = 64

# Sentinel hash for ignored features. Used instead of null because Spark boxes every element to sort a nullable array.
NEUTRAL_HASH = 0


def _bits_with_min_votes(min_votes: int, votes: Sequence[Column]) -> Column:
    """Return the bits that are set in at least ``min_votes`` of the ``votes``."""
    first, *rest = votes
    with_first = (
        first.bitwiseAND(_bits_with_min_votes(min_votes - 1, rest))
        if min_votes > 1
        else first
    )
    return (
        with_first.bitwiseOR(_bits_with_min_votes(min_votes, rest))
        if min_votes <= len(rest)
        else with_first
    )


def prepare_feature_hashes(hashes: Column) -> Column:
    """Drop ``NEUTRAL_HASH``, then deduplicate and sort the hashes for :func:`fingerprint`. They must not be null."""
    return sort_array(
        array_distinct(array_remove(hashes, lit(NEUTRAL_HASH).cast("bigint")))
    )


def fingerprint(sorted_hashes: Column, n_blocks: int, hashes_per_block: int) -> Column:
    """Return an array of ``n_blocks`` blocks, all null if ``sorted_hashes`` is null. The input must not be empty.

    Select this as a top-level column: Spark does not eliminate common subexpressions inside conditionals or lambdas.
    """
    anchors = [
        2**BLOCK_BITS * block // n_blocks - 2 ** (BLOCK_BITS - 1)
        for block in range(n_blocks)
    ]
    merged = sort_array(concat(sorted_hashes, lit(anchors)))

    def compute_block(index: int) -> Column:
        start = array_position(merged, anchors[index]).cast("int") - (index + 1)
        return _bits_with_min_votes(
            hashes_per_block // 2 + 1,
            [
                get(sorted_hashes, (start + offset) % size(sorted_hashes))
                for offset in range(hashes_per_block)
            ],
        )

    return array(*map(compute_block, range(n_blocks)))


def hamming_share(left: Column, right: Column, max_blocks: int) -> Column:
    """Return the normalised Hamming distance between two fingerprints, or null if their sizes differ."""
    block_distances = (
        bit_count(get(left, block).bitwiseXOR(get(right, block)))
        for block in range(max_blocks)
    )
    distance = reduce(add, (coalesce(n_bits, lit(0)) for n_bits in block_distances))
    return when(size(left) == size(right), distance / (BLOCK_BITS * size(left)))
