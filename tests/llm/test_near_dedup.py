from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    replace_random_words,
    brute_force_components,
    prose,
    run_corpus_sql,
    tokenize_words,
)
from tests.support import assert_same_rows, create_df
from trackdelta.llm.buckets import find_bucket_components
from trackdelta.llm.minhash import (
    compute_match_threshold,
    compute_shingle_sets,
    compute_signatures,
)
from trackdelta.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from trackdelta.llm.queries import near_duplicates
from trackdelta.statements import load_statement


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def expected_survivor_indices(rows: list[tuple], width: int) -> list[int]:
    """Return, for each row, the index of the row retained from its near-duplicate group."""
    shingle_sets = [shingles(text, width) for _, text, _ in rows]

    def meets_jaccard_threshold(a: int, b: int) -> bool:
        n_common = len(shingle_sets[a] & shingle_sets[b])
        return n_common > 0 and 5 * n_common >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        )

    groups = brute_force_components(range(len(rows)), meets_jaccard_threshold)
    return [
        min(group, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for group in groups.values()
    ]


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_sets_have_one_hash_per_distinct_shingle(width):
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + ["a b a b a b", "a b c"]
    assert list(map(len, compute_shingle_sets(pa.array(texts), width))) == [
        len(shingles(text, width)) for text in texts
    ]


def test_pairs_at_jaccard_threshold_have_enough_minhash_collisions():
    word_lists = [prose(seed, 100, vocabulary=10**9).split() for seed in range(1000)]
    overlapping_texts = (
        pa.array(" ".join(words[window]) for words in word_lists)
        for window in (slice(90), slice(10, 100))
    )
    left_signatures, right_signatures = (
        compute_signatures(compute_shingle_sets(texts, 1), 128, seed=0)
        for texts in overlapping_texts
    )
    collisions = (left_signatures == right_signatures).sum(axis=1)
    assert (collisions.mean(), collisions.std()) == pytest.approx((102.4, 4.5), abs=0.5)
    assert collisions.min() >= compute_match_threshold(128, 0.8, 1e-6) == 79


def test_near_duplicates_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        run_corpus_sql(sample_dir, load_statement("near_duplicates")),
    )


def test_chains_large_clusters_and_edge_cases_match_brute_force_with_small_tiles(spark):
    chain = [prose(10, 60)]
    original = prose(11, 80)
    words = prose(12, 11).split()
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    variants = [
        replace_random_words(original, seed, 1 + seed % 7) for seed in range(120)
    ]
    threshold_texts = [" ".join(words), " ".join(words[:9]), " ".join(words[3:])]
    texts = [
        *chain,
        *variants,
        *threshold_texts,
        *[original] * 60,
        replace_random_words(LONG_TEXT, 0, 100),
    ]
    Random(0).shuffle(texts)
    rows = EDGE_CASE_ROWS + [(100 + i, text, "a") for i, text in enumerate(texts)]
    groups_df = find_near_duplicate_groups(
        create_corpus(spark, rows), NearDedupSettings(shingle_words=2, tile_rows=16)
    )
    expected = [
        (row[0], len(shingles(row[1], 2)), rows[survivor_index][0])
        for row, survivor_index in zip(rows, expected_survivor_indices(rows, 2))
    ]
    assert_same_rows(groups_df, expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    documents_df = create_corpus(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "source"),
        [EDGE_CASE_ROWS[i] for i in set(expected_survivor_indices(EDGE_CASE_ROWS, 5))],
    )


def test_large_bucket_with_unrelated_leader_avoids_all_pairs_comparison(spark):
    comparison_counts = []

    def match_same_parity(left, right):
        pairs_df = (
            left.alias("a").join(right.alias("b"), "bucket").filter("a.label < b.label")
        )
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("a.node % 2 = b.node % 2").select("a.node", "b.node")

    nodes_df = create_df(
        spark,
        "bucket bigint, node bigint, weight int",
        [(0, 1, 9), *((0, 2 * n, 1) for n in range(300))],
    )
    postings_df = nodes_df.union(
        nodes_df.filter("node = 1").selectExpr("bucket", "3", "0")
    )
    components_df = find_bucket_components(
        postings_df.withColumns({"size": lit(1), "place": lit(0)}),
        match_same_parity,
        crowded=10,
    )
    assert_same_rows(components_df, [(3, 1), *((2 * n, 0) for n in range(1, 300))])
    assert sum(comparison_counts) < 1000


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_corpus(spark, [])).isEmpty()
