from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from trackdelta.llm.kdtree import KdTree, TreePartitioner, split_into_leaves
from trackdelta.llm.neighbours import (
    build_index,
    chi_square_quantile,
    search,
    measure_search_cost,
)
from trackdelta.llm.queries import nearest_neighbours


def embeddings(spark, rows: list[tuple]):
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "shard": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Assert that every score is the exact cosine similarity, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row.query_id] @ unit_vectors[row.vec_id] for row in results]
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.99, 10), (0.05, 64)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 23.209, 46.595], abs=1e-3)


def test_kdtree_yields_each_point_once_in_distance_order():
    points = np.random.default_rng(0).integers(10, size=(2000, 3)).astype(float)
    batches = list(
        KdTree(points, split_into_leaves(points, 16)).nearest_first(points[0] + 0.3)
    )
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(len(points))) and len(batches[0][0]) < 100
    assert distances == pytest.approx(
        np.sort(((points - points[0] - 0.3) ** 2).sum(axis=1))
    )


def test_tree_partitioner_balances_cells_and_colocates_duplicates():
    points = np.random.default_rng(0).standard_normal((700, 3))
    assert (
        list(
            np.unique(TreePartitioner(points, 7).cells_of(points), return_counts=True)[
                1
            ]
        )
        == [100] * 7
    )
    assert (
        len(
            set(
                TreePartitioner(np.repeat(points[:2], [99, 1], axis=0), 7).cells_of(
                    points
                )
            )
        )
        == 2
    )
    assert len(set(TreePartitioner(points[:0], 7).cells_of(points))) == 1


def test_recall_on_real_embeddings(spark, large_sample_dir):
    table = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            nearest_neighbours(spark, large_sample_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.95
    )


def test_confidence_controls_early_stopping_in_multi_shard_search(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 32))
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, shard_values=40_000)
    queries_df = df.filter("vec_id % 20 = 0")
    low_confidence_recall, high_confidence_recall = (
        compute_recall(
            search(index, queries_df, 5, confidence, block_values=3000).collect(),
            vectors,
            range(0, 3000, 20),
        )
        for confidence in (0.2, 0.98)
    )
    assert (
        index.n_shards == 3
        and 0.2 <= low_confidence_recall < 0.8
        and high_confidence_recall >= 0.97
    )


def test_queries_on_clustered_vectors_probe_few_shards(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((200, 32))[rng.integers(200, size=8000)] + rng.normal(
        0, 0.05, (8000, 32)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, leaf_rows=16, shard_values=8000)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.rows.count() == len(vectors) and index.n_shards >= 32
    assert (
        compute_recall(
            search(index, queries_df, 5).collect(), vectors, range(0, 8000, 20)
        )
        >= 0.97
    )
    n_shards, n_verified = (
        measure_search_cost(index, queries_df, 5)
        .groupBy()
        .avg("n_shards", "n_verified")
        .first()
    )
    assert n_shards < index.n_shards / 8 and n_verified < len(vectors) / 100


def test_duplicate_vectors_are_spread_across_shards_and_need_few_verifications(spark):
    vectors = np.random.default_rng(3).standard_normal((3000, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, shard_values=2000, max_cells=4)
    duplicates_df = df.filter("vec_id % 3 = 0")
    assert (
        len(index.cells) <= 4
        and index.rows.groupBy("shard").count().filter("count > 400").isEmpty()
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(0, 3000, 3)
        for rank, vec_id in enumerate(
            [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2], 1
        )
    ]
    assert_same_rows(search(index, duplicates_df, 2).drop("score"), expected)
    assert (
        measure_search_cost(index, duplicates_df, 2)
        .filter("n_verified > 20 + 3 * n_shards")
        .isEmpty()
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = [
        (None, [1, 0]),
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [1, math.nan]),
        (6, [math.inf, 1]),
    ]
    duplicate_rows = [(vec_id, [3, 4]) for vec_id in range(399, 99, -1)]
    edge_case_rows = [
        (7, [1e200, 0]),
        (7, [1e200, 0]),
        (8, [1e-200, 0]),
        (9, [1, 0, 0]),
        (10, [-1, 0, 0]),
        (11, [1]),
    ]
    df = embeddings(spark, invalid_rows + duplicate_rows + edge_case_rows)
    assert_same_rows(
        search(
            build_index(df, leaf_rows=8, shard_values=300),
            df.filter("vec_id <= 100 AND vec_id != 8"),
            2,
        ),
        [
            (7, 1, 8, 1.0),
            (7, 2, 100, 0.6),
            (9, 1, 10, -1.0),
            (10, 1, 9, -1.0),
            (100, 1, 101, 1.0),
            (100, 2, 102, 1.0),
        ],
    )


def test_empty_index_returns_no_rows(spark):
    assert search(
        build_index(embeddings(spark, [])), embeddings(spark, [(1, [1])]), 5
    ).isEmpty()


def test_search_handles_empty_and_unindexed_queries(spark):
    index = build_index(
        embeddings(spark, [(1, [1, 0]), (2, [0, 1]), (3, [-1, 0])]), shard_values=2
    )
    assert search(index, embeddings(spark, []), 2).isEmpty()
    assert_same_rows(
        search(index, embeddings(spark, [(9, [4, 3])]), 2),
        [(9, 1, 1, 0.8), (9, 2, 2, 0.6)],
    )
