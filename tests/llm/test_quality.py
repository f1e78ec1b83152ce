from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    prose,
)
from tests.support import assert_same_rows, create_df
from trackdelta.llm.quality import (
    QualitySettings,
    filter_by_quality,
    quality_score,
    train_quality_model,
)
from trackdelta.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id bigint, quality int"
FAST_SETTINGS = QualitySettings(min_updates=1000)

# Regular text is labelled high quality (1) and uppercased text low quality (0).
ROWS = [
    (n, prose(n, 30) if n % 2 else prose(n, 30).upper(), "a") for n in range(100, 160)
]
LABEL_ROWS = [(n, n % 2) for n in range(100, 160)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        create_corpus(spark, ROWS),
        create_df(spark, LABELS_SCHEMA, LABEL_ROWS),
        FAST_SETTINGS,
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scores = quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_training_ignores_invalid_labels_duplicates_and_row_order(spark, model):
    invalid_labels = [
        (None, 1),
        (1, 0),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 1),
        (6, 7),
        (999, 0),
    ]
    documents_df = create_corpus(spark, EDGE_CASE_ROWS + ROWS[::-1] + ROWS)
    labels_df = create_df(spark, LABELS_SCHEMA, invalid_labels + LABEL_ROWS * 2)
    assert np.array_equal(
        train_quality_model(documents_df, labels_df, FAST_SETTINGS).embeddings,
        model.embeddings,
    )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, model):
    good_text = prose(1, 30)
    bad_text = prose(2, 30).upper()
    texts = [
        None,
        "",
        good_text,
        bad_text,
        good_text,
        good_text,
        f"{prose(3, 2000)} {LONG_TEXT.upper()}",
    ]
    scored_df = (
        create_corpus_from_texts(spark, texts)
        .select("doc_id", quality_score(model))
        .orderBy("doc_id")
    )
    scores = [score for _, score in scored_df.collect()]
    assert (
        scores[:2] == [0.5, 0.5]
        and scores[2] == scores[4] == scores[5] > 0.9
        and max(scores[3], scores[6]) < 0.1
    )


def reference_feature_buckets(text: str) -> list[int]:
    """Return the hash bucket of every word, word bigram and character 2- to 4-gram, without vectorisation."""
    word_hashes = [xxhash.xxh3_64_intdigest(word) for word in text.encode().split()]
    buckets = []
    for prev_hash, word_hash in zip([0, *word_hashes], word_hashes):
        bigram_hash = (prev_hash * 0x9E3779B97F4A7C15 + word_hash) % 2**64
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bigram_hash = (bigram_hash ^ bigram_hash >> shift) * multiplier % 2**64
        buckets += [
            word_hash >> 46,
            (0x9E3779B97F4A7C15 if prev_hash == word_hash else bigram_hash) >> 46,
        ]
    for end, char in enumerate(text):
        ngram_hash = ord(char) * 0x9E3779B1 % 2**32
        for prev_char in f"   {text}"[end : end + 3][::-1]:
            ngram_hash = (
                (ngram_hash >> 15 ^ ngram_hash ^ ord(prev_char)) * 0x9E3779B1 % 2**32
            )
            buckets.append(ngram_hash >> 14)
    return buckets


def test_score_matches_softmax_of_projected_mean_embedding(spark, model):
    texts = [
        "a",
        " \t",
        "so so é 夜曲 😀",
        *(f"{prose(n, 9)}\n{prose(n, n).upper()}" for n in range(6, 12)),
    ]
    exp_logits = (
        np.exp(
            model.output
            @ model.embeddings[reference_feature_buckets(text)].mean(
                axis=0, dtype=float
            )
        )
        for text in texts
    )
    scored_rows = (
        create_corpus_from_texts(spark, texts)
        .select("doc_id", quality_score(model))
        .orderBy("doc_id")
        .collect()
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        [positive / (negative + positive) for negative, positive in exp_logits],
        rel=1e-5,
    )


def test_filter_returns_passing_rows_unchanged(spark, model):
    documents_df = create_corpus(spark, EDGE_CASE_ROWS + ROWS)
    assert_same_rows(filter_by_quality(documents_df, model, 0), documents_df)
    assert_same_rows(
        filter_by_quality(create_corpus(spark, ROWS), model, 0.3),
        create_corpus(spark, ROWS[1::2]),
    )


def test_untrained_model_gives_neutral_scores_and_handles_empty_input(spark):
    untrained_model = train_quality_model(
        create_corpus(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert_same_rows(
        create_corpus(spark, ROWS).select(quality_score(untrained_model)),
        [(0.5,)] * len(ROWS),
    )
    assert filter_by_quality(create_corpus(spark, []), untrained_model, 0.3).isEmpty()
