"""Shingle sets and MinHash signatures (Broder, 1997) for a batch of texts."""

from __future__ import annotations

from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackdelta.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    combine_hashes,
    hash_words,
    iter_row_ranges,
    split_words,
)

# An inverted index key packs the signature coordinate into the high bits and its hash value into this many low bits.
VALUE_BITS = 40

_SHINGLES_IN_CACHE = 1 << 16


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams of length ``shingle_size``, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    padded = np.insert(hash_words(words), np.repeat(offsets[1:], shingle_size - 1), 0)
    shingles = padded[: len(padded) - shingle_size + 1]
    for shift in range(1, shingle_size):
        shingles = combine_hashes(shingles, padded[shift : shift + len(shingles)])
    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * (shingle_size - 1)
        n_words = end - start
        sorted_hashes = np.sort(
            shingles[
                padded_start : padded_start
                + max(n_words - shingle_size + 1, min(n_words, 1))
            ]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], n_coordinates: int, seed: int
) -> np.ndarray:
    """Return one MinHash signature per set, as a row of packed coordinate-value keys.

    The probability that two sets collide on a given coordinate is their Jaccard similarity.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=n_coordinates, dtype=np.uint64
    ) | np.uint64(1)
    shingle_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64)
        for shingles in shingle_sets
    ]
    offsets = lengths_to_offsets(np.array([len(shingles) for shingles in shingle_sets]))
    min_hashes = np.empty((n_coordinates, len(shingle_sets)), np.uint64)
    for start, end in iter_row_ranges(offsets, _SHINGLES_IN_CACHE):
        shingles, chunk_offsets = (
            np.concatenate(shingle_sets[start:end]),
            offsets[start:end] - offsets[start],
        )
        permuted = np.empty_like(shingles)
        for coordinate, multiplier in enumerate(multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            min_hashes[coordinate, start:end] = np.minimum.reduceat(
                permuted, chunk_offsets
            )
    values = (min_hashes.T * GOLDEN_RATIO_64) >> np.uint64(64 - VALUE_BITS)
    return values.astype(np.int64) | (np.arange(n_coordinates) << VALUE_BITS)


def compute_match_threshold(
    n_coordinates: int, similarity: float, miss_rate: float
) -> int:
    """Return the highest collision threshold whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    binomial_pmf = (
        comb(n_coordinates, n) * similarity**n * (1 - similarity) ** (n_coordinates - n)
        for n in range(n_coordinates)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))
