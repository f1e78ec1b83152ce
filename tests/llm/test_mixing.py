from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_corpus, prose, tokenize_words
from tests.support import assert_same_rows, create_df
from trackdelta.llm.mixing import (
    assign_cyclic_weights,
    plan_source_mix,
    apply_mix,
    schedule_blocks,
)
from trackdelta.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight int"


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_is_sampled_to_its_capped_target(spark, tmp_path):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + n, prose(n, 200 + n), f"s{n % 3}") for n in range(90)]
        + [(99, "", "wordless")]
    )
    create_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed_rows = source_mix(spark, str(tmp_path)).collect()
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize_words(text))
    targets = reference_targets(sizes)
    expected = [
        (doc_id, len(tokenize_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in mixed_rows], expected)
    for row in mixed_rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_every_schedule_prefix_approximates_source_proportions(spark):
    n_blocks = {"a": 700, "b": 333, "c": 50, "d": 1}
    slots = (
        schedule_blocks(
            create_df(spark, "origin string, n_blocks bigint", n_blocks.items())
        )
        .orderBy("slot")
        .collect()
    )
    seen = Counter()
    for prefix_length, row in enumerate(slots, 1):
        assert row.block == seen[row.origin]
        seen[row.origin] += 1
        assert all(
            abs(seen[source] - prefix_length * n / len(slots)) < 4
            for source, n in n_blocks.items()
        )
    assert seen == n_blocks


def test_mix_fills_blocks_and_returns_whole_documents_in_schedule_order(spark):
    rows = [
        (n, prose(n, 10), "large" if n < 50 else "small" if n < 60 else "unweighted")
        for n in range(70)
    ]
    documents_df = create_corpus(spark, rows)
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("large", 1), ("small", 1), ("absent", 5)]
    )
    mix = plan_source_mix(documents_df, weights_df, block_words=25)
    spans = mix.spans.orderBy("slot", "offset").collect()
    words_per_slot = Counter()
    for span in spans:
        assert span.offset == words_per_slot[span.slot]
        words_per_slot[span.slot] += span.length
    assert list(words_per_slot.values()) == [25] * 28

    mixed_df = apply_mix(documents_df, mix)
    assert mixed_df.columns == documents_df.columns
    mixed_rows = [row[:3] for row in mixed_df.collect()]
    assert mixed_rows == [
        rows[span.document.doc_id]
        for span in spans
        if span.start <= 5 < span.start + span.length
    ]
    assert Counter(source for *_, source in mixed_rows) == {"large": 40, "small": 30}

    reversed_input_mix = plan_source_mix(
        create_corpus(spark, rows[::-1]), weights_df, block_words=25
    )
    assert_same_rows(reversed_input_mix.spans.drop("row"), mix.spans.drop("row"))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_corpus_samples_nothing(spark, rows):
    documents_df = create_corpus(spark, rows)
    mix = plan_source_mix(documents_df, assign_cyclic_weights(documents_df, [1]))
    assert_same_rows(mix.taken().select("target", "taken"), [(0.0, 0)] * len(rows))
