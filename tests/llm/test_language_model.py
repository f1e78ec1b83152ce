from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    prose,
    tokenize_words,
)
from tests.support import assert_same_rows
from trackdelta.llm.batches import lengths_to_offsets
from trackdelta.llm.gru import END_SYMBOL, GruNetwork
from trackdelta.llm.language_model import (
    LanguageModelSettings,
    score_documents,
    train_language_model,
)
from trackdelta.llm.queries import language_model_scores


@pytest.fixture
def network() -> GruNetwork:
    """A GRU over seven symbols in three classes, with random double-precision weights."""
    bounds = np.array([0, 1, 3, 7])
    return GruNetwork(
        bounds,
        3,
        np.random.default_rng(0).standard_normal(len(GruNetwork(bounds, 3).vector)),
    )


def single_window_loss(network: GruNetwork, symbols: list[int]) -> float:
    inputs = np.array([END_SYMBOL, *symbols[:-1]])[:, None]
    targets = np.array(symbols)[:, None]
    return network.loss_gradient(
        inputs, targets, targets >= 0, np.zeros((network.units, 1))
    )[0]


def reference_log_likelihood(network: GruNetwork, symbols: list[int]) -> float:
    """Compute the log-likelihood with an unvectorized implementation of the standard GRU equations."""
    (
        embedding,
        input_weights,
        gate_bias,
        recurrent_weights,
        output_weights,
        output_bias,
    ) = (param.tolist() for param in network.weights)
    units = network.units
    bounds = network.class_bounds.tolist()
    class_rows = range(bounds[-1], bounds[-1] + len(bounds) - 1)
    family_rows = range(class_rows.stop, len(output_weights))

    def dot(row: list[float], vector: list[float]) -> float:
        return sum(a * b for a, b in zip(row, vector))

    def log_softmax(target_row: int, rows: range) -> float:
        logits = {
            row: dot(output_weights[row], state) + output_bias[row][0] for row in rows
        }
        return logits[target_row] - math.log(sum(map(math.exp, logits.values())))

    state, total = [0.0] * units, 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = [
            dot(row, embedding[previous]) + bias
            for row, (bias,) in zip(input_weights, gate_bias)
        ]
        hidden_proj = [dot(row, state) for row in recurrent_weights]
        gates = [
            1 / (1 + math.exp(-input_proj[n] - hidden_proj[n]))
            for n in range(2 * units)
        ]
        candidate = [
            math.tanh(input_proj[n] + gates[n - units] * hidden_proj[n])
            for n in range(2 * units, 3 * units)
        ]
        state = [
            gates[n] * state[n] + (1 - gates[n]) * candidate[n] for n in range(units)
        ]
        class_id = bisect_right(bounds, symbol) - 1
        family_id = class_id // network.family_size
        total += log_softmax(family_rows[family_id], family_rows)
        total += log_softmax(
            class_rows[class_id],
            class_rows[family_id * network.family_size :][: network.family_size],
        )
        total += log_softmax(symbol, range(bounds[class_id], bounds[class_id + 1]))
    return total


def test_scores_match_reference_regardless_of_partitioning(spark):
    texts = [prose(seed, 20 + seed, vocabulary=60) for seed in range(40)]
    settings = LanguageModelSettings(
        network_words=25, units=4, window=4, rounds=2, shard_tokens=300
    )
    model, other_model = (
        train_language_model(
            create_corpus_from_texts(spark, texts).repartition(n), settings
        )
        for n in (1, 7)
    )
    assert np.allclose(
        model.network.vector, other_model.network.vector, rtol=1e-5, atol=1e-6
    )

    counts = Counter(" ".join(texts).split())
    vocab = sorted(counts, key=lambda word: (-counts[word], word))[:25]

    def oov_bucket(word: str) -> int:
        first, second = word.encode().ljust(2)[:2]
        return (37 * first + second) % 256

    def reference_score(words: list[str]) -> float:
        symbols = [
            257 + vocab.index(word) if word in vocab else 1 + oov_bucket(word)
            for word in words
        ]
        total = reference_log_likelihood(
            model.network, model.numbering[[*symbols, END_SYMBOL]].tolist()
        )
        for word in (word for word in words if word not in vocab):
            bucket_total = sum(
                n + 1
                for other, n in counts.items()
                if other not in vocab and oov_bucket(other) == oov_bucket(word)
            )
            total += math.log((counts[word] + 1) / (bucket_total + 1))
        return total / math.log(10)

    assert model.numbering[END_SYMBOL] == END_SYMBOL and sorted(
        model.numbering
    ) == list(range(257 + len(vocab)))
    unseen_texts = ["", "A é", prose(99, 70, vocabulary=80)]
    scores = [
        row.score
        for row in score_documents(model, create_corpus_from_texts(spark, unseen_texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [reference_score(tokenize_words(text, lower=True)) for text in unseen_texts],
        rel=1e-5,
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        *rng.integers(7, size=(2, 6, 4)),
        rng.random((6, 4)) < 0.8,
        rng.standard_normal((3, 4)),
    )
    loss, gradient, _ = network.loss_gradient(*window)
    perturbed = (
        GruNetwork(network.class_bounds, 3, network.vector + step)
        for step in 1e-7 * np.eye(len(gradient))
    )
    assert gradient == pytest.approx(
        [(other.loss_gradient(*window)[0] - loss) / 1e-7 for other in perturbed],
        abs=1e-4,
    )


def test_hierarchical_softmax_sums_to_one(network):
    prefix_loss = single_window_loss(network, [3, 5])
    probabilities = [
        math.exp(prefix_loss - single_window_loss(network, [3, 5, symbol]))
        for symbol in range(7)
    ]
    assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("at_once", [1, 7, 10_000])
def test_document_likelihood_is_independent_of_windowing_and_batching(network, at_once):
    documents = [
        [*Random(length).choices(range(1, 7), k=length), END_SYMBOL]
        for length in (0, 40, 3, 3, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(documents),
        lengths_to_offsets(list(map(len, documents))),
        at_once,
    )
    assert -actual == pytest.approx(
        [single_window_loss(network, symbols) for symbols in documents]
    )


def test_edge_case_counts_and_base_scores_match_brute_force(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + n, prose(n, 20), "a") for n in range(20)]
    create_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokenized = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2,
            [*tokenize_words(text, lower=True), None],
        )
        for doc_id, text, _ in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in tokenized:
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
            )
        )
    scores = language_model_scores(spark, str(tmp_path)).collect()
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores) and any(
        row.held_out for row in scores
    )


def test_model_learns_word_order_and_joined_counts_match_broadcast_counts(spark):
    def make_sequential_words(seed: int) -> list[str]:
        return [f"w{(seed + n) % 20}" for n in range(60)] + prose(
            seed, 3, vocabulary=500
        ).split()

    settings = LanguageModelSettings(network_words=20, window=8, lanes=16, rounds=2)
    model = train_language_model(
        create_corpus_from_texts(
            spark, (" ".join(make_sequential_words(seed)) for seed in range(600))
        ),
        settings,
    )
    unseen_df = create_corpus_from_texts(
        spark,
        [
            " ".join(make_sequential_words(1000)),
            " ".join(Random(0).sample(make_sequential_words(1000), 63)),
        ],
    )
    ordered, shuffled = scores = (
        score_documents(model, unseen_df).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )
    assert_same_rows(
        score_documents(replace(model, frequent=model.frequent[:20]), unseen_df), scores
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(
        create_corpus(spark, []), LanguageModelSettings(rounds=1)
    )
    (row,) = score_documents(model, create_corpus_from_texts(spark, ["a b"])).collect()
    assert row[:4] == (0, 3, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(257), rel=0.01
    )
    assert score_documents(model, create_corpus(spark, [])).isEmpty()
