"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A text's mean
embedding is passed through a softmax over the two labels. All features come from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from trackdelta.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    split_batches,
    combine_hashes,
    hash_words,
    row_sums,
    split_words,
)
from trackdelta.llm.corpus import text_or_empty
from trackdelta.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]
Example = tuple[np.ndarray, np.ndarray, int]
"""A training example: a text's distinct hash buckets, the n-gram count per bucket, and its label."""

_CHUNK_BYTES = 1 << 20
# Odd 32-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualitySettings:
    bucket_bits: int = 18
    dimensions: int = 8
    longest_gram: int = 4
    """Maximum character n-gram length. The minimum is two."""
    max_examples: int = 8_000
    """Maximum number of labelled documents to train on, sampled by a hash of their ids."""
    max_features: int = 24_000_000
    """Cap on the sum of the examples' distinct n-gram counts (about 5 bytes each). Further examples are dropped."""
    epochs: int = 5
    min_updates: int = 20_000
    """Minimum number of SGD updates. Small samples are trained for extra epochs to reach it."""
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    embeddings: np.ndarray
    """Embedding matrix, with one row per hash bucket."""
    output: np.ndarray
    """Output layer weights, with one row per label."""


def _buckets(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all texts as a ragged array (values, offsets), once per n-gram type."""
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[offsets[:-1][np.diff(offsets) > 0]] = 0
    # All bigrams of a repeated word share one hash, so repetition is detected even for unseen words.
    bigrams = np.where(
        previous_hashes == hashes,
        GOLDEN_RATIO_64,
        combine_hashes(previous_hashes, hashes),
    )
    for ngrams in (hashes, bigrams):
        yield (ngrams >> np.uint64(64 - settings.bucket_bits)).astype(
            np.uint32
        ), offsets

    # Hash the n-grams ending at each character. Texts are left-padded with spaces so no n-gram spans two texts.
    padding = " " * (settings.longest_gram - 1)
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        (padding + padding.join(strings)).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    text_mask = np.insert(
        np.ones(offsets[-1], bool), np.repeat(offsets[:-1], len(padding)), False
    )
    ngrams = code_points * _HASH_MULTIPLIER
    for lag in range(1, settings.longest_gram):
        ngrams = (
            (ngrams >> np.uint32(15)) ^ ngrams ^ np.roll(code_points, lag)
        ) * _HASH_MULTIPLIER
        yield ngrams[text_mask] >> np.uint32(32 - settings.bucket_bits), offsets


def _load_examples(batches: Batches, settings: QualitySettings) -> Iterator[Example]:
    """Yield examples backed by one large buffer, which, unlike many small allocations, returns to the OS when freed."""
    buffer, buffer_offset, n_features = (
        np.empty(2 * settings.max_features, np.uint32),
        0,
        0,
    )

    def copy_to_buffer(values: np.ndarray) -> np.ndarray:
        nonlocal buffer_offset
        stored = buffer[buffer_offset:].view(np.min_scalar_type(values.max()))[
            : len(values)
        ]
        stored[:] = values
        buffer_offset += -(-stored.nbytes // buffer.itemsize)
        return stored

    for batch in split_batches(batches, _CHUNK_BYTES):
        buckets_by_type = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in _buckets(batch["text"], settings)
        ]
        for label, *bucket_arrays in zip(batch["label"].to_pylist(), *buckets_by_type):
            buckets, counts = np.unique(
                np.concatenate(bucket_arrays), return_counts=True
            )
            n_features += len(buckets)
            if n_features > settings.max_features:
                return
            if len(buckets):
                yield copy_to_buffer(buckets), copy_to_buffer(counts), label


def _run_sgd(
    examples: list[Example], settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD, one example at a time, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (2, settings.dimensions)
    ).astype(np.float32)
    if not examples:
        return embeddings, output
    epochs = max(settings.epochs, -(-settings.min_updates // len(examples)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, counts, label = examples[example_index]
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = output @ mean
        errors = np.exp(logits - np.logaddexp(*logits))
        errors[label] -= 1
        errors *= settings.learning_rate * (1 - step / len(order))
        # Averaging shrinks a long text's gradient. Rescale the update so the mean moves as much as for a short text.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), errors @ output
        )
        output -= np.outer(errors, mean)
    return embeddings, output


def _fit(settings: QualitySettings, batches: Batches) -> Batches:
    weights = _run_sgd(list(_load_examples(batches, settings)), settings)
    yield pa.record_batch(
        [[matrix.tobytes()] for matrix in weights], ["embeddings", "output"]
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train on the full texts of a bounded sample of documents. ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    Rows without an id, a text or a valid label are ignored, as are ids with conflicting labels. Duplicate ids are
    deduplicated by keeping the lexicographically greatest text. If no examples remain, the model scores every text
    0.5. Training is deterministic, regardless of how the input is partitioned.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    label = col("quality").cast("int")
    texts = documents.select(doc_id, text_or_empty().alias("text"))
    label_ranges = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(F.min(label).alias("label"), F.max(label).alias("top"))
    )
    valid_labels = lookup_join(
        label_ranges.filter("label = top").drop("top"),
        texts.select("doc_id").distinct(),
        "doc_id",
        "semi",
    )
    sample_order = [xxhash64(lit(settings.seed), "doc_id"), "doc_id"]
    sampled_labels = broadcast(
        valid_labels.orderBy(*sample_order).limit(settings.max_examples)
    )
    sample = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = sample.repartition(1).sortWithinPartitions(*sample_order)
    weight_rows = sample.mapInArrow(
        partial(_fit, settings), "embeddings binary, output binary"
    ).collect()
    if not weight_rows:
        return QualityModel(settings, *_run_sgd([], settings))
    weights = (
        np.frombuffer(matrix, np.float32).reshape(-1, settings.dimensions)
        for matrix in weight_rows[0]
    )
    return QualityModel(settings, *weights)


def quality_score(model: QualityModel) -> Column:
    """Return a column expression for the probability that ``text`` has label 1. It requires no shuffle.

    Long texts are not truncated. Null and empty texts have no n-grams and score 0.5. The score is deterministic and
    depends only on the text.
    """
    settings = model.settings
    # Mean pooling and the output layer are both linear, so each bucket's embedding reduces to one log-odds weight.
    log_odds = model.embeddings @ (model.output[1] - model.output[0])

    def predict_proba(texts: pa.Array) -> np.ndarray:
        total, n_grams = 0.0, 0
        for buckets, offsets in _buckets(texts, settings):
            total = total + row_sums(log_odds.take(buckets), offsets)
            n_grams = n_grams + np.diff(offsets)
        return 0.5 + 0.5 * np.tanh(0.5 * total / np.maximum(n_grams, 1))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(predict_proba(chunk["text"]) for chunk in chunks)]
            )
        )

    return score(text_or_empty())


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose :func:`quality_score` is at least ``threshold``, with their columns unchanged."""
    return documents.filter(quality_score(model) >= threshold)
