"""Fuzzy document fingerprints using a TLSH-style locality-sensitive hash (based on Oliver et al., 2013).

A five-byte window slides over the text, and the six triplets that end with its last byte are hashed into buckets.
The digest stores each bucket's quartile, so small edits to the text barely change it. Digests have a fixed size, so
document versions can be compared without retaining their text or shuffling it between executors.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, struct

from trackdelta.operators.joins import lookup_join

MAX_DISTANCE = 1000

_WINDOW, _BUCKETS = 5, 256
_SLICE_BYTES = 1 << 16
# Odd 32-bit hash multiplier derived from the golden ratio.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

# Digest layout: checksum, log length and two quartile ratios (one byte each), followed by two bits per bucket.
_HEADER_BYTES = 4
_DIGEST_BYTES = _HEADER_BYTES + _BUCKETS // 4
_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
_STEPS_PER_DOUBLING, _RATIO_STEPS = 4, 16

# Distance penalties: per bucket for a quartile difference of 0 to 3, and per step of difference in a header field.
_BUCKET_PENALTY = np.array([0, 1, 2, 6], np.uint8)
_STEP_PENALTY = 4
# Unrelated texts average slightly less than this penalty per compared bucket.
_UNRELATED_PENALTY = 2


def _compute_bucket_counts(data: bytes) -> np.ndarray:
    """Count triplet hashes per bucket, left-padding with zeros so every byte ends a window. Slicing bounds memory."""
    padded = np.frombuffer(bytes(_WINDOW - 1) + data, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(data), _SLICE_BYTES):
        n_windows = min(_SLICE_BYTES, len(data) - start)
        # Multiplication distributes over a triplet's bytes, so multiply each byte once and reuse it across triplets.
        low = (
            padded[start : start + n_windows + _WINDOW - 1].astype(np.uint32)
            * _GOLDEN_RATIO_32
        )
        middle, high = low << 8, low << 16
        for salt, (i, j) in enumerate(combinations(range(_WINDOW - 1), 2)):
            hashes = (
                high[i : i + n_windows] + middle[j : j + n_windows] + low[_WINDOW - 1 :]
            )
            hashes += np.uint32((salt << 24) * int(_GOLDEN_RATIO_32) % 2**32)
            counts += np.bincount(hashes >> 24, minlength=_BUCKETS)
    return counts


def _digest(data: bytes) -> str:
    counts = _compute_bucket_counts(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    lower, median, upper = quartiles.tolist()
    log_length = int(_STEPS_PER_DOUBLING * math.log2(len(data) + 1))
    ratios = (_RATIO_STEPS * quartile // max(upper, 1) for quartile in (lower, median))
    body = (quartiles.searchsorted(counts).reshape(-1, 4) << _SHIFTS).sum(axis=1)
    return bytes([zlib.crc32(data) & 0xFF, log_length, *ratios, *body.tolist()]).hex()


def _decoded(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode fingerprints into header and bucket quartile arrays, with one row per fingerprint."""
    packed = np.frombuffer(
        bytes.fromhex("".join(fingerprints.to_pylist())), np.uint8
    ).reshape(-1, _DIGEST_BYTES)
    quartiles = (packed[:, _HEADER_BYTES:, None] >> _SHIFTS) & 3
    return packed[:, :_HEADER_BYTES].astype(np.int64), quartiles.reshape(
        -1, _BUCKETS
    ).astype(np.int8)


def _compute_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    (left_header, left_quartiles), (right_header, right_quartiles) = _decoded(
        left
    ), _decoded(right)
    header_diffs = np.abs(left_header - right_header)
    penalty = _BUCKET_PENALTY[np.abs(left_quartiles - right_quartiles)].sum(
        axis=1, dtype=np.int64
    )
    penalty += (header_diffs[:, 0] > 0) + _STEP_PENALTY * header_diffs[:, 1:].sum(
        axis=1
    )
    # Short texts leave most buckets empty, and matching empty buckets are not evidence of similarity.
    n_compared = np.maximum(
        np.count_nonzero(left_quartiles | right_quartiles, axis=1), 1
    )
    return np.minimum(
        -(-MAX_DISTANCE * penalty // (_UNRELATED_PENALTY * n_compared)), MAX_DISTANCE
    )


def fingerprint(text: Column) -> Column:
    """Compute the digest of the full text's UTF-8 bytes as 136 hexadecimal digits, without a shuffle.

    Null text is treated as empty. Text of any length has a digest, and identical texts have identical digests.
    """

    @arrow_udf("string")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array([_digest(data.as_py() or b"") for data in texts], pa.string())

    return compute_digests(text.cast("string").cast("binary"))


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two fingerprints: 0 only if they are equal, and at most ``MAX_DISTANCE``.

    The distance is symmetric. The result is null if either input is null or is not a valid fingerprint.
    """

    @arrow_udf("bigint")
    def compute_distances(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pattern = f"^[0-9a-f]{{{2 * _DIGEST_BYTES}}}$"
        is_valid = pc.and_(
            *(
                pc.match_substring_regex(side, pattern)
                for side in (left_digests, right_digests)
            )
        ).fill_null(False)
        distances = _compute_distances(
            left_digests.filter(is_valid), right_digests.filter(is_valid)
        )
        return pc.replace_with_mask(
            pa.nulls(len(is_valid), pa.int64()),
            is_valid,
            pa.array(distances, pa.int64()),
        )

    return compute_distances(left, right)


def likeness(left: Column, right: Column) -> Column:
    """Convert :func:`fingerprint_distance` to a similarity score from 0 to 1, where 1 means equal fingerprints."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def add_partner_similarity(
    df: DataFrame, key: str, partner: str, output_col: str = "likeness"
) -> DataFrame:
    """Set ``output_col`` to each row's ``fingerprint`` similarity to the row whose ``key`` matches its ``partner``.

    The partner may be an earlier version or a suspected original, and the join key may be heavily skewed. Each input
    row, including duplicates, yields one output row; unmatched rows get null. For duplicate keys, the smallest
    fingerprint is used. Other columns pass through regardless of their names, and empty input gives empty output.
    """
    partners_df = df.groupBy(col(key).alias("partner")).agg(
        F.min("fingerprint").alias("theirs")
    )
    packed_df = df.select(col(partner).alias("partner"), struct("*").alias("row"))
    scored_row = col("row").withField(
        output_col, likeness(col("row.fingerprint"), col("theirs"))
    )
    return lookup_join(packed_df, partners_df, "partner", "left").select(
        inline(array(scored_row))
    )
