"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled and split into blocks with a fixed word count. The van der Corput sequence, mapped
through the sources' cumulative shares, assigns a source to each slot of the mix, and a source's n-th slot takes its
n-th block. This keeps every contiguous range of the mix close to the target weights, not just the mix as a whole.

Sources are stored as DataFrame rows, so there can be millions of them, and documents can be heavily skewed towards one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from trackdelta.llm.corpus import WHITE_SPACE, document_key, text_or_empty
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.ranking import add_row_number, add_running_total
from trackdelta.session import get_shuffle_partitions
from trackdelta.sources.scratch import materialise, materialise_with_metrics

# Bin size that turns the range join between points and sources into an equi-join.
_POINTS_PER_CELL = 64


class Mix(NamedTuple):
    """A source mixing plan. ``origin`` wraps the source in a struct to give a null-safe join key."""

    documents: DataFrame
    """One row per input row: ``row``, ``document``, ``origin`` and ``size`` in words."""
    sources: DataFrame
    """One row per ``origin``, with its ``source_size`` and ``target`` in words."""
    spans: DataFrame
    """Contents of each ``slot``: ``length`` words from word ``start`` of ``row`` in ``epoch``, placed at ``offset``."""

    def taken(self) -> DataFrame:
        """Return ``documents`` with source statistics, words ``taken`` across all epochs, and ``first_slot``."""
        usage = self.spans.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        return lookup_join(
            self.documents.join(usage, "row", "left").fillna(0, ["taken"]),
            self.sources,
            "origin",
        )


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source")).alias("origin")


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = documents.select("source").distinct().withColumn("all", lit(0))
    weight_index = (col("place") - 1) % len(weight_cycle)
    ranked = add_row_number(sources, ["all"], [asc_nulls_last("source")], "place")
    return ranked.select(
        "source",
        get(
            lit([float(weight) for weight in weight_cycle]), weight_index.cast("int")
        ).alias("weight"),
    )


def _allocate_word_targets(
    doc_sizes: DataFrame, weights: DataFrame, size_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources to the rest (water-filling)."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = lookup_join(source_sizes, source_weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, metrics = materialise_with_metrics(sources, words=F.sum("source_size"))
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= col("weight") * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (size_ratio * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.select(
                "origin",
                "source_size",
                least(cap, col("weight") * scale).alias("target"),
            )
        scale = next_scale


def van_der_corput(index: Column, bits: int) -> Column:
    """Return point ``index`` of the base-2 sequence scaled by 2 ** ``bits``, i.e. the bit-reversed index."""
    reversed_bits = (
        shiftleft(shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), reversed_bits, lit(0).cast("bigint"))


def schedule_blocks(block_counts: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``origin``, given ``n_blocks`` per origin.

    The first 2 ** m points hit each of 2 ** m equal subintervals of the unit interval once, so allocating one
    subinterval per block gives every source exactly the slots it needs. Points in unallocated subintervals are
    skipped, so slot numbers are increasing but not contiguous.
    """
    running_totals = add_running_total(
        block_counts.withColumn("all", lit(0)),
        ["all"],
        ["origin"],
        col("n_blocks"),
        "end",
    )
    source_ranges = running_totals.select(
        "origin", (col("end") - col("n_blocks")).alias("begin"), "end"
    )
    source_ranges, metrics = materialise_with_metrics(
        source_ranges, blocks=F.max("end")
    )
    bits = ((metrics["blocks"] or 1) - 1).bit_length()
    points = block_counts.sparkSession.range(2**bits).select(
        col("id").alias("slot"), van_der_corput(col("id"), bits).alias("point")
    )
    cells = expr(
        f"explode(sequence(begin DIV {_POINTS_PER_CELL}, (end - 1) DIV {_POINTS_PER_CELL}))"
    )
    slots = lookup_join(
        points.withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}")),
        source_ranges.withColumn("cell", cells),
        "cell",
        where=expr("point >= begin AND point < end"),
    )
    ranked = add_row_number(
        slots.select("origin", "slot"), ["origin"], ["slot"], "place"
    )
    return ranked.select("origin", (col("place") - 1).alias("block"), "slot")


def _split_into_blocks(
    doc_sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split its word quota into blocks."""
    doc_epochs = lookup_join(doc_sizes.filter("size > 0"), quotas, "origin").withColumn(
        "epoch", expr("explode(sequence(0, (quota - 1) DIV source_size))")
    )
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "document"), "document", "row"]
    spans = (
        add_running_total(doc_epochs, ["origin"], sort_keys, col("size"), "end")
        .withColumns({"begin": col("end") - col("size"), "end": least("end", "quota")})
        .filter("begin < end")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
    )
    block_start = col("block") * block_words
    span_start = greatest("begin", block_start)
    return spans.select(
        "origin",
        "block",
        (span_start - block_start).alias("offset"),
        "row",
        "document",
        "size",
        "epoch",
        (span_start - col("begin")).alias("start"),
        (least("end", block_start + block_words) - span_start).alias("length"),
    )


def plan_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``size_ratio`` times the corpus word count, allocated to sources by ``weights`` (source, weight).

    No document is sampled more than ``max_epochs`` times, and each source meets its target to the nearest word. A null
    source is treated like any other, and sources without a positive weight contribute nothing. Null and empty texts
    have no words and are never sampled; long texts span several blocks. Duplicate rows and rows with a null id are
    included. Only ``doc_id``, ``text`` and ``source`` are read. The plan is deterministic, and empty for empty input.
    """
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("bigint")
    doc_sizes = materialise(
        documents.select(
            monotonically_increasing_id().alias("row"),
            document_key().alias("document"),
            _source_key(),
            word_count.alias("size"),
        )
    )
    sources = _allocate_word_targets(doc_sizes, weights, size_ratio, max_epochs)
    quotas = sources.select(
        "origin", "source_size", F.round("target").cast("bigint").alias("quota")
    ).filter("quota > 0")
    slots = schedule_blocks(
        quotas.select(
            "origin", expr(f"(quota - 1) DIV {block_words} + 1").alias("n_blocks")
        )
    )
    return Mix(
        doc_sizes,
        sources,
        lookup_join(
            _split_into_blocks(doc_sizes, quotas, block_words, seed),
            slots,
            ["origin", "block"],
        ),
    )


def apply_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the rows of ``documents`` in mix order, once for each time they are sampled, with all their columns.

    Texts are never truncated: a document that crosses its source's target is included if its middle word is within
    the target. Rows with the same id, text and source are treated as interchangeable.
    """
    join_keys = ["document", "origin"]
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    midpoint_spans = mix.spans.filter(
        "size DIV 2 BETWEEN start AND start + length - 1"
    ).select(*join_keys, "slot", "offset")
    duplicate_counts = (
        mix.documents.groupBy(*join_keys)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    positions, metrics = materialise_with_metrics(
        lookup_join(midpoint_spans, duplicate_counts, join_keys, "left"),
        slots=F.max("slot") + 1,
        repeated=count("copies"),
    )
    keyed_docs = documents.select(
        document_key().alias("document"), _source_key(), struct("*").alias("columns")
    )
    unique_positions = positions.filter("copies IS NULL")
    duplicate_positions = positions.filter("copies > 1")
    sampled = lookup_join(
        unique_positions,
        apply_bloom_filter(keyed_docs, unique_positions, join_keys),
        join_keys,
    )
    if metrics["repeated"]:
        sampled = sampled.union(
            lookup_join(
                duplicate_positions,
                apply_bloom_filter(
                    keyed_docs, duplicate_positions, join_keys
                ).dropDuplicates(join_keys),
                join_keys,
            )
        )
    # Slots are evenly filled, so they can be range-partitioned directly, avoiding the sampling pass of a global sort.
    partition_id = expr(f"int(slot * {n_partitions} DIV {metrics['slots'] or 1})")
    return (
        sampled.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot", "offset")
        .select("columns.*")
    )
