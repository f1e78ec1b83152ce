"""Group spelling variants using a pivotal prefix filter on bigrams (Deng et al., 2014).

Bigrams are ranked globally, rarest first. A word's *prefix* is its three rarest bigrams, and its *pivots* are two of
those that do not overlap. A single edit cannot change both pivots. So for two words at edit distance 1, the one whose
prefix ends earlier has a pivot in the other's prefix, at most one position away. Only these pairs are verified.

There are few distinct bigrams, so their posting lists grow with the vocabulary. A single edit also leaves half of a
word unchanged, so each list is partitioned by that half. A tiled join handles lists that are still long. Neither step
loses any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from trackdelta.llm.corpus import ascii_lower, text_or_empty
from trackdelta.operators.graph import resolve_chain_ends
from trackdelta.operators.joins import tiled_join
from trackdelta.session import get_shuffle_partitions
from trackdelta.sources.scratch import materialise

Batches = Iterator[pa.RecordBatch]

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_GRAM, _PREFIX, _PIVOTS = 2, 3, 2
_MIN_WORD_LENGTH = _PREFIX + _GRAM - 1

# Latin-1 bigrams each get their own hash bucket. Others may collide, which only costs extra comparisons.
_NUM_BIGRAM_BUCKETS = 1 << 16

_GRAMS_TYPE = "array<struct<gram: int, first: int, last: int>>"
_SIGNATURE_SCHEMA = f"word string, n bigint, parities int, prefix_end int, pivots {_GRAMS_TYPE}, prefix {_GRAMS_TYPE}"


def word_occurrences(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of ``letters`` in each full text, with ASCII lowercased.

    Null and empty texts yield no words. Every row is processed, including duplicates and rows without an id. No other
    columns are read.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(f"[{letters}]+"), 0)
    return documents.select("doc_id", explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets both minimums and its count ``n``. Counts are pre-aggregated map-side."""
    if min_length < _MIN_WORD_LENGTH:
        raise ValueError(
            f"words need at least {_MIN_WORD_LENGTH} characters to have two pivots"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.filter(col("n") >= min_count)


def _hash_bigrams(word: str) -> list[int]:
    return [
        (256 * first + second) % _NUM_BIGRAM_BUCKETS
        for first, second in pairwise(map(ord, word))
    ]


def _compute_parity_mask(word: str) -> int:
    """Return a bitmask of the character buckets with an odd count in the word. One edit flips at most two bits."""
    return reduce(xor, (1 << ord(character) % 31 for character in word))


def _count_batch_bigrams(batches: Batches) -> Batches:
    counts = np.zeros(_NUM_BIGRAM_BUCKETS, np.int64)
    for batch in batches:
        buckets = np.fromiter(
            (
                bucket
                for word in batch["word"].to_pylist()
                for bucket in _hash_bigrams(word)
            ),
            np.int64,
        )
        counts += np.bincount(buckets, minlength=_NUM_BIGRAM_BUCKETS)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _collect_bigram_counts(words: DataFrame) -> dict[int, int]:
    """Collect the bigram count of each hash bucket across the distinct words."""
    partial_counts = words.select("word").mapInArrow(
        _count_batch_bigrams, "cell bigint, count bigint"
    )
    return dict(partial_counts.groupBy("cell").sum("count").collect())


def choose_pivots(
    positions: Sequence[int], weights: Sequence[int], n_pivots: int = _PIVOTS
) -> tuple[int, ...]:
    """Select the ``n_pivots`` non-overlapping bigrams with the lowest total weight from ascending ``positions``.

    Uses dynamic programming: each pass takes the best selection ending at each bigram and extends it by one pivot.
    """
    best_selections = [
        (weight, (position,)) for position, weight in zip(positions, weights)
    ]
    for _ in range(n_pivots - 1):
        extended = []
        for position, weight in zip(positions, weights):
            if non_overlapping := [
                (total, selected)
                for total, selected in best_selections
                if selected[-1] + _GRAM <= position
            ]:
                total, selected = min(non_overlapping)
                extended.append((total + weight, (*selected, position)))
        best_selections = extended
    return min(best_selections)[1]


def _add_signatures(counts: dict[int, int], batches: Batches) -> Batches:
    """Add each word's pivots and prefix. Each bigram is stored as its rank and its first and last position."""
    buckets_by_count = sorted(counts, key=lambda bucket: (counts[bucket], bucket))
    ranks = {bucket: rank for rank, bucket in enumerate(buckets_by_count)}

    def compute_signature(word: str) -> tuple:
        grams = [ranks[bucket] for bucket in _hash_bigrams(word)]
        positions = sorted(sorted(range(len(grams)), key=grams.__getitem__)[:_PREFIX])
        rarest = [grams[position] for position in positions]
        pivots = choose_pivots(
            positions, [counts[buckets_by_count[gram]] for gram in rarest]
        )
        prefix = [
            (gram, grams.index(gram), len(grams) - 1 - grams[::-1].index(gram))
            for gram in sorted({*rarest})
        ]
        return (
            _compute_parity_mask(word),
            max(rarest),
            [(grams[position], position, position) for position in pivots],
            prefix,
        )

    grams_type = pa.list_(
        pa.struct(dict.fromkeys(("gram", "first", "last"), pa.int32()))
    )
    signature_type = pa.struct(
        {
            "parities": pa.int32(),
            "prefix_end": pa.int32(),
            "pivots": grams_type,
            "prefix": grams_type,
        }
    )
    for batch in batches:
        signatures = pa.array(
            map(compute_signature, batch["word"].to_pylist()), signature_type
        )
        yield pa.record_batch(
            [*batch.columns, *signatures.flatten()],
            [*batch.column_names, *signature_type.names],
        )


def _build_postings(signatures: DataFrame, grams_col: str) -> DataFrame:
    """Index each word by the bigrams in ``grams_col``, once per half it may share with a longer, equal or shorter word."""
    length = F.length("word")
    shorter_length = col("shorter")
    midpoint = shiftright(shorter_length, 1)
    halves = array(F.left("word", midpoint), F.right("word", shorter_length - midpoint))
    return (
        signatures.withColumn("shorter", explode(array(length, length - 1)))
        .select("*", posexplode(halves).alias("side", "half"))
        .select("*", inline(grams_col))
        .select(
            xxhash64("gram", "shorter", "side", "half").alias("list"),
            "word",
            "n",
            "parities",
            "prefix_end",
            "first",
            "last",
            (length - shorter_length).alias("surplus"),
        )
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for :func:`count_words` pairs one edit apart, in both orders."""
    signatures = materialise(
        words.select("word", "n").mapInArrow(
            partial(_add_signatures, _collect_bigram_counts(words)), _SIGNATURE_SCHEMA
        )
    )
    pivots, prefixes = _build_postings(signatures, "pivots").drop(
        "last"
    ), _build_postings(signatures, "prefix")
    prefixes = prefixes.toDF(
        "list", "other", *(f"other_{name}" for name in prefixes.columns[2:])
    )
    candidates = (
        tiled_join(pivots, prefixes, "list")
        .filter("bit_count(parities ^ other_parities) <= 2")
        .filter("prefix_end <= other_prefix_end AND surplus + other_surplus <= 1")
        .filter("first BETWEEN other_first - other_surplus AND other_last + surplus")
    )
    verified = candidates.filter(
        (col("word") != col("other")) & (levenshtein("word", "other", 1) == 1)
    )
    left = struct("word", "n")
    right = struct(col("other").alias("word"), col("other_n").alias("n"))
    pairs = materialise(
        verified.select(least(left, right), greatest(left, right))
        .toDF("low", "high")
        .distinct()
    )
    return (
        pairs.select("low.*", "high.*")
        .union(pairs.select("high.*", "low.*"))
        .toDF("word", "n", "other", "other_n")
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each counted ``word`` in ``occurrences``.

    Two words are neighbours if their Levenshtein distance is 1. A word's ``form`` is its most frequent neighbour, with
    ties broken by code point order, provided that neighbour is at least ``min_ratio`` times as frequent as the word.
    The chain of forms ends at the ``root``, which identifies the group. A word without a form is its own root.

    Null words are dropped, words are never truncated, and every row is counted, including duplicates. No other
    columns are read, and empty input yields an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    n_partitions = get_shuffle_partitions(occurrences.sparkSession)
    words = materialise(
        count_words(occurrences, min_length, min_count).repartition(
            n_partitions, "word"
        )
    )
    top_neighbour = F.min(struct((-col("other_n")).alias("rarity"), "other"))
    neighbours = (
        find_one_edit_pairs(words)
        .groupBy("word")
        .agg(count("*").alias("n_near"), top_neighbour.alias("best"))
    )
    meets_min_ratio = -col("best.rarity") >= min_ratio * col("n")
    with_forms = materialise(
        words.join(neighbours, "word", "left").select(
            "word",
            when(meets_min_ratio, col("best.other")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(meets_min_ratio, -col("best.rarity")).alias("form_n"),
        )
    )
    roots = resolve_chain_ends(
        with_forms.select("word", "form").dropna()
    ).withColumnRenamed("node", "word")
    return with_forms.join(roots, "word", "left").select(
        "word", "form", coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
