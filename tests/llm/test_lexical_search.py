from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    prose,
    run_corpus_sql,
)
from tests.support import assert_same_rows
from trackdelta.llm import balltree
from trackdelta.llm.lexical_search import SearchSettings, search_documents
from trackdelta.llm.queries import benchmark_matches
from trackdelta.statements import load_statement


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force_ranking(
    documents: list[tuple], items: list[tuple], k: int
) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text, _ in documents
        if reference_tokenize(text)
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    n_terms = sum(counts.total() for _, counts in term_counts)

    def bm25_score(terms: list[str], counts: Counter) -> int:
        length_norm = 25 + 75 * counts.total() * len(term_counts) // n_terms
        idfs = (
            math.floor(
                1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        )
        return sum(
            idf * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for idf, term in zip(idfs, terms)
        )

    rows = []
    for item_id, text in items:
        terms = reference_tokenize(text)
        scores = (
            (doc_id, bm25_score([term for term in terms if term in counts], counts))
            for doc_id, counts in term_counts
        )
        ranked_hits = sorted(
            (hit for hit in scores if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(ranked_hits[:k], 1)]
    return rows


def create_items_df(spark, items: list[tuple]):
    return create_corpus(spark, [(*item, None) for item in items]).withColumnRenamed(
        "doc_id", "item_id"
    )


def build_ball_tree(vectors: np.ndarray, leaf: int) -> balltree.BallNode:
    dims, rows = np.nonzero(vectors.T)
    return balltree.build_tree(
        list(range(len(vectors))), rows, dims, vectors[rows, dims], leaf
    )


@pytest.mark.parametrize("scale", [3, 2 * 10**10])
def test_ball_tree_search_matches_brute_force(scale):
    rng = np.random.default_rng(0)
    vectors = (scale - rng.integers(0, 3, (300, 12))) * (rng.random((300, 12)) < 0.4)
    tree = build_ball_tree(vectors, leaf=2)
    for query in rng.integers(0, 3, (60, 12)):
        hits = []
        balltree.search(tree, np.flatnonzero(query), query[query > 0], hits, 5)
        assert (
            sorted(hits)
            == sorted(
                (score, -row) for row, score in enumerate((vectors @ query).tolist())
            )[-5:]
        )


def test_node_radius_bounds_its_vectors_in_exact_arithmetic():
    vectors = 2 * 10**10 + np.random.default_rng(1).integers(0, 2, (64, 500))
    nodes = [build_ball_tree(vectors, leaf=1)]
    for node in nodes:
        nodes.extend(node.halves)
        offsets = (vectors[node.ids] - node.outline[:-1, 0]).astype(object)
        assert (offsets * offsets).sum(axis=1).max() <= node.radius**2


def test_search_prunes_unrelated_topics_and_later_duplicates():
    rng = np.random.default_rng(2)
    topic_vectors = np.kron(
        np.eye(8, dtype=np.int64), np.ones((64, 10), np.int64)
    ) * rng.integers(50, 100, (512, 80))
    assert (
        balltree.search(
            build_ball_tree(topic_vectors, leaf=8),
            np.arange(10),
            np.ones(10, np.int64),
            [],
            3,
        )
        <= 128
    )
    assert (
        balltree.search(
            build_ball_tree(np.ones((512, 4), np.int64), leaf=8),
            np.arange(4),
            np.ones(4, np.int64),
            [],
            3,
        )
        == 8
    )


@pytest.mark.parametrize(
    "sizes", [{}, dict(block_bytes=150, shard_entries=40, leaf_documents=2)]
)
def test_edge_case_ranking_matches_brute_force_regardless_of_sharding(spark, sizes):
    documents = EDGE_CASE_ROWS + [
        (n, prose(n % 45, 5 + n % 45, vocabulary=60), "a") for n in range(100, 200)
    ]
    items = [(n, prose(n, 8, vocabulary=60)) for n in range(5)] + [
        (5, None),
        (6, " ,;"),
        (7, "unheard"),
        (8, "ONE one, École-école 夜曲 3"),
        (8, "ONE one, École-école 夜曲 3"),
        (None, prose(2, 30)),
        (9, LONG_TEXT),
    ]
    result_df = search_documents(
        create_corpus(spark, documents),
        create_items_df(spark, items),
        4,
        SearchSettings(**sizes),
    )
    assert_same_rows(result_df, brute_force_ranking(documents, items, 4))


def test_sample_benchmark_matches_reference_sql(spark, sample_dir):
    result_df = benchmark_matches(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df, run_corpus_sql(sample_dir, load_statement("benchmark_matches"))
    )


@pytest.mark.parametrize(
    "texts, items",
    [([], ["one"]), (["one"], []), ([None, "?"], ["one"]), (["one"], [""])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, texts, items):
    assert search_documents(
        create_corpus_from_texts(spark, texts),
        create_items_df(spark, list(enumerate(items))),
    ).isEmpty()
