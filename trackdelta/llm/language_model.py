"""Score full documents with a recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words plus one end-of-text token. The most frequent words have their own network symbols;
all others map to one of 256 shapes, which are hash buckets of a word's first bytes. Within a shape, probabilities use
add-one smoothed corpus counts, with one extra count for unseen words, so every corpus word has its own probability.

Counting and training both use every training document. Documents are hash-partitioned into shards of a configured size,
a network replica is trained on each shard, and the replicas are averaged after each round (McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from trackdelta.llm.batches import (
    lengths_to_offsets,
    split_batches,
    row_sums,
    split_words,
)
from trackdelta.llm.corpus import (
    document_key,
    checkpoint_step,
    checkpoint_step_with_metrics,
    text_or_empty,
)
from trackdelta.llm.gru import END_SYMBOL, GruNetwork
from trackdelta.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

_N_SHAPES = 256
_SHAPE_OFFSET = END_SYMBOL + 1
_WORD_OFFSET = _SHAPE_OFFSET + _N_SHAPES
_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training settings. The defaults are sized for filtering a large corpus on CPUs."""

    network_words: int = 4096
    classes: int = 48
    units: int = 16
    window: int = 32
    """Number of steps after which backpropagation is truncated. The hidden state carries over between windows."""
    lanes: int = 256
    rounds: int = 4
    """Each round trains on a disjoint subset of the documents, so all rounds together make one epoch."""
    shard_tokens: int = 1 << 20
    """Approximate number of tokens per replica per round. Larger shards learn more but reduce parallelism."""
    learning_rate: float = 0.02
    broadcast_words: int = 1 << 18
    """Maximum number of word counts to broadcast. The remaining counts are joined, with the same result."""
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    network: GruNetwork
    numbering: np.ndarray
    """Network id of each symbol: end symbol first, then by descending frequency, so frequent ones get small classes."""
    counts: DataFrame
    """``word`` and ``count`` for every word in the training documents."""
    frequent: pa.Table
    """The top rows of ``counts``, most frequent first. The first ``network_words`` have their own network symbols."""
    network_words: int
    shape_totals: np.ndarray
    n_tokens: int
    n_distinct: int
    n_ends: int


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def _shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes to a shape id. Single-byte words are padded with a space."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, np.int64, len(words) + 1, 8 * words.offset)
    word_bytes = np.frombuffer(data or b"", np.uint8)
    second_bytes = np.where(
        np.diff(starts) > 1, word_bytes.take(starts[:-1] + 1, mode="clip"), ord(" ")
    )
    return (
        word_bytes.take(starts[:-1]).astype(np.int32) * 37 + second_bytes
    ) % _N_SHAPES


class _TokenizedBatch:
    """A batch's words, their symbols, and their ``ranks`` in the ``known`` vocabulary (``len(known)`` if absent)."""

    def __init__(self, texts: pa.Array, known: pa.ChunkedArray, network_words: int):
        self.words, self.bounds = split_words(pc.ascii_lower(texts))
        self.ranks = pc.index_in(self.words, known).fill_null(len(known)).to_numpy()
        shapes = _SHAPE_OFFSET + _shapes(self.words)
        self.symbols = np.where(
            self.ranks < network_words, _WORD_OFFSET + self.ranks, shapes
        )

    def ended(self, symbol_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of each text's symbols mapped through ``symbol_ids``, with ``END_SYMBOL`` appended."""
        return np.insert(
            symbol_ids.take(self.symbols), self.bounds[1:], END_SYMBOL
        ), self.bounds + np.arange(len(self.bounds))


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, _CHUNK_BYTES):
        words, counts = pc.value_counts(
            split_words(pc.ascii_lower(batch["text"]))[0]
        ).flatten()
        yield pa.record_batch({"word": words, "shape": _shapes(words), "count": counts})


def _train_replica(
    class_bounds: np.ndarray,
    shared: Broadcast,
    settings: LanguageModelSettings,
    rate: float,
    batches: Batches,
) -> Batches:
    """Train a replica on one shard. Yield its weights scaled by the token count, with that count appended."""
    weights, symbol_ids, words = shared.value
    network = GruNetwork(class_bounds, settings.units, weights)
    streams = (
        _TokenizedBatch(batch["text"], words, len(words)).ended(symbol_ids)[0]
        for batch in split_batches(batches, _CHUNK_BYTES)
    )
    n_tokens = network.train(streams, settings.lanes, settings.window, rate)
    yield pa.record_batch(
        {
            "weighted": [
                (np.append(network.vector.astype(np.float64), 1) * n_tokens).tobytes()
            ]
        }
    )


def _train(
    model: LanguageModel, texts_df: DataFrame, settings: LanguageModelSettings
) -> None:
    network = model.network
    words = model.frequent["word"].take(np.arange(model.network_words))
    n_shards = max(
        1, math.ceil(model.n_tokens / (settings.rounds * settings.shard_tokens))
    )
    hashed_df = texts_df.withColumn("draw", xxhash64(document_key()))
    shard_id = pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    for round_index in range(settings.rounds):
        round_df = hashed_df.filter(pmod("draw", lit(settings.rounds)) == round_index)
        round_df = round_df.repartitionById(n_shards, shard_id).sortWithinPartitions(
            "draw"
        )
        model_broadcast = texts_df.sparkSession.sparkContext.broadcast(
            (network.vector, model.numbering, words)
        )
        learning_rate = settings.learning_rate * (1 - round_index / settings.rounds)
        replicas_df = round_df.mapInArrow(
            partial(
                _train_replica,
                network.class_bounds,
                model_broadcast,
                settings,
                learning_rate,
            ),
            "weighted binary",
        )
        # Use tree aggregation so that no single node receives the replicas from every task.
        weighted_sum = replicas_df.rdd.treeAggregate(
            np.zeros(1), lambda acc, row: acc + np.frombuffer(row.weighted), add, 3
        )
        model_broadcast.destroy()
        if weighted_sum[-1]:
            network.vector[:] = weighted_sum[:-1] / weighted_sum[-1]


def _select_vocabulary(counts_df: DataFrame, max_words: int) -> pa.Table:
    """Return the words above the lowest count threshold that keeps at most ``max_words``, most frequent first.

    The threshold comes from a histogram of the counts. A plain top-k would send k words per partition to a single task.
    """
    histogram_df = (
        counts_df.groupBy("count")
        .agg(count("*").alias("n_words"))
        .orderBy(desc("count"))
        .limit(max_words + 1)
    )
    count_values, n_words = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    threshold = int(count_values[np.cumsum(n_words) > max_words].max(initial=0))
    return (
        counts_df.filter(col("count") > threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def train_language_model(
    documents: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count words and train on every row's full ``text``. Null is treated as empty, and duplicate rows all count.

    Empty input gives a uniform model. The same rows give the same model regardless of partitioning.
    """
    texts_df = _select_texts(documents)
    grouped_counts = texts_df.mapInArrow(
        _count_words, "word string, shape int, count bigint"
    ).groupBy("word", "shape")
    counts_df, metrics = checkpoint_step_with_metrics(
        grouped_counts.agg(F.sum("count").alias("count")), tokens=F.sum("count")
    )
    frequent_words = _select_vocabulary(
        counts_df, max(settings.broadcast_words, settings.network_words)
    )
    network_vocab = frequent_words.take(
        np.arange(min(settings.network_words, len(frequent_words)))
    )

    # A shape's total sums the add-one counts of its words outside the network vocabulary, plus one for unseen words.
    shape_totals = np.ones(_N_SHAPES)
    for shape, total in (
        counts_df.groupBy("shape").agg(F.sum(col("count") + 1)).collect()
    ):
        shape_totals[shape] += total
    vocab_totals = network_vocab["count"].to_numpy() + 1
    np.subtract.at(shape_totals, network_vocab["shape"].to_numpy(), vocab_totals)

    n_documents = texts_df.count()
    symbol_totals = np.concatenate([[n_documents + 1], shape_totals, vocab_totals])
    order = np.concatenate(
        [
            [END_SYMBOL],
            _SHAPE_OFFSET + np.argsort(-symbol_totals[_SHAPE_OFFSET:], kind="stable"),
        ]
    )
    network = GruNetwork.untrained(
        symbol_totals[order], settings.classes, settings.units, settings.seed
    )
    n_tokens = (metrics["tokens"] or 0) + n_documents
    n_distinct = metrics["count"] + min(n_documents, 1)
    model = LanguageModel(
        network,
        np.argsort(order),
        counts_df.drop("shape"),
        frequent_words,
        len(network_vocab),
        shape_totals,
        n_tokens,
        n_distinct,
        n_documents,
    )
    _train(model, texts_df, settings)
    return model


def score_documents(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` is the model's score for the untruncated text, and ``base_score`` is an add-one smoothed unigram baseline.
    Null or empty text is scored as just the end token. Every row is scored, including duplicates and rows with a null
    id. Only ``doc_id`` and ``text`` are read, and empty input gives empty output.
    """
    class_bounds = model.network.class_bounds
    units = model.network.units
    network_words = model.network_words
    log_shape_totals = np.log10(
        np.concatenate([[1], model.shape_totals, np.ones(network_words)])
    )
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.network.vector, model.numbering, model.frequent)
    )

    def score_partition(batches: Batches) -> Batches:
        """Compute partial scores from broadcast data. Other words count as unseen and are listed in ``rare``."""
        weights, symbol_ids, frequent_words = model_broadcast.value
        network = GruNetwork(class_bounds, units, weights)
        vocab_log_counts = np.append(
            np.log10(frequent_words["count"].to_numpy() + 1), 0
        )
        for batch in split_batches(batches, _CHUNK_BYTES):
            tokens = _TokenizedBatch(
                batch["text"], frequent_words["word"], network_words
            )
            log_counts = vocab_log_counts[tokens.ranks]
            is_rare = tokens.ranks == len(frequent_words)
            within_shape_log_probs = row_sums(
                log_counts * (tokens.ranks >= network_words)
                - log_shape_totals[tokens.symbols],
                tokens.bounds,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(tokens.bounds),
                    "n_rare": row_sums(is_rare, tokens.bounds, np.int64),
                    "count_logs": row_sums(log_counts, tokens.bounds),
                    "score": network.log_likelihoods(*tokens.ended(symbol_ids))
                    / math.log(10)
                    + within_shape_log_probs,
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(is_rare)[tokens.bounds],
                        tokens.words.filter(is_rare),
                    ),
                }
            )

    schema = "doc_id bigint, n_words bigint, n_rare bigint, count_logs double, score double, rare array<string>"
    partial_scores_df = _select_texts(documents).mapInArrow(score_partition, schema)
    partial_scores_df = checkpoint_step(
        partial_scores_df.withColumn("row", monotonically_increasing_id())
    )
    rare_stats = lookup_join(
        partial_scores_df.select("row", explode("rare").alias("word")),
        model.counts,
        "word",
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )
    n_tokens = col("n_words") + 1
    log_numerator = col("count_logs") + col("rare_logs") + math.log10(model.n_ends + 1)
    joined_df = partial_scores_df.join(rare_stats, "row", "left").fillna(
        0, ["rare_known", "rare_logs"]
    )
    return joined_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            col("n_words") - col("n_rare") + col("rare_known") + min(model.n_ends, 1)
        ).alias("n_known"),
        (
            log_numerator - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        (col("score") + col("rare_logs")).alias("score"),
    )
