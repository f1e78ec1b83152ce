from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, create_corpus, replace_random_words, prose
from tests.support import assert_same_rows, configured, create_df
from trackdelta.sources.scratch import materialise

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, f"{prose(n, 100)}\n{prose(n + 500, 100)}", f"s{n % 2}")
        for n in range(100, 130)
    ]
    low_quality_rows = [(n, prose(n, 40).upper(), "s0") for n in range(200, 220)]
    footer_rows = [(n, f"{prose(n, 50)}\n{prose(9, 8)}", "s1") for n in (300, 301)]
    exact_duplicate = (400, clean_rows[0][1], "s0")
    near_duplicate = (
        401,
        replace_random_words(clean_rows[1][1].replace("\n", " "), 0, 2),
        "s0",
    )
    labels = [
        (row[0], int(row in clean_rows))
        for row in clean_rows[:15] + low_quality_rows[:10]
    ]
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    df = create_corpus(
        spark,
        [
            *clean_rows,
            *low_quality_rows,
            *footer_rows,
            exact_duplicate,
            near_duplicate,
            *EDGE_CASE_ROWS,
        ],
    )
    df = input_df = df.selectExpr("*", "bigint(length(text)) AS n_chars")

    results = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialise(stage(spark, df, str(tmp_path)))
        assert name == "packing" or df.dtypes == input_df.dtypes
        results.append(df.collect())
    after_quality, after_line_dedup, after_near_dedup, after_mix = (
        Counter(row.doc_id for row in rows) for rows in results[:4]
    )

    assert not any(after_quality[row[0]] for row in low_quality_rows)
    assert (
        after_quality[400],
        after_line_dedup[400],
        after_line_dedup[401],
        after_near_dedup[401],
    ) == (1, 0, 1, 0)
    assert {*clean_rows, footer_rows[0], (301, prose(301, 50), "s1")} <= {
        row[:3] for row in results[2]
    }
    assert all(row.text is None or row.n_chars == len(row.text) for row in results[1])
    assert (
        set(results[3]) <= set(results[2])
        and max(after_mix[row[0]] for row in clean_rows) == 3
    )
    assert (
        Counter(piece.doc_id for piece in results[4] if piece.start == 0) == after_mix
    )


def test_each_stage_handles_edge_case_rows_as_documented(spark, tmp_path):
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    blank_rows = [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[-1]]
    duplicate_row = EDGE_CASE_ROWS[6]
    null_id_row = EDGE_CASE_ROWS[11]
    input_rows = [*blank_rows, duplicate_row, duplicate_row, null_id_row]
    expected_by_stage = [
        input_rows,
        input_rows,
        [*blank_rows, duplicate_row, null_id_row],
        [duplicate_row, duplicate_row, null_id_row],
    ]
    *results, pieces_df = (
        stage(spark, create_corpus(spark, input_rows), str(tmp_path))
        for _, stage in corpus_pipeline.STAGES
    )
    for result_df, expected_rows in zip(results, expected_by_stage, strict=True):
        assert_same_rows(result_df, create_corpus(spark, expected_rows))
    first_pieces_df = pieces_df.where("start = 0").select(
        "position", "doc_id", col("doc_tokens") == 1
    )
    assert_same_rows(
        first_pieces_df,
        [
            (position, row[0], row in blank_rows)
            for position, row in enumerate(input_rows)
        ],
    )


def test_packed_steps_preserve_mix_order_and_weights(spark):
    sources = dict(a=(40, 900), b=(1500, 40), c=(150, 160))
    rows = [
        (n, prose(n, n_words), name)
        for name, (n_rows, n_words) in sources.items()
        for n in range(n_rows)
    ]
    rows = [(3 * n + "abc".index(name), text, name) for n, text, name in rows * 8]
    with configured(spark, {"spark.sql.shuffle.partitions": "20"}):
        mixed_df = materialise(
            corpus_pipeline.mix(spark, create_corpus(spark, rows), "")
        )
        pieces = corpus_pipeline.pack(spark, mixed_df, "").drop("ids").toPandas()
    assert set(pieces.position) == set(range(mixed_df.count())) and set(
        pieces.step
    ) == set(range(pieces.step.max() + 1))
    assert np.corrcoef(pieces.position, pieces.step)[0, 1] > 0.99
    token_counts = (
        pieces.groupby([10 * pieces.step // (pieces.step.max() + 1), pieces.doc_id % 3])
        .length.sum()
        .unstack()
    )
    tokens_per_step = 8 * 2048
    assert np.allclose(
        token_counts,
        np.outer(token_counts.sum(axis=1), [1 / 6, 2 / 6, 3 / 6]),
        atol=tokens_per_step,
    )


def test_run_leaves_only_final_result_in_checkpoint_dir(spark, tmp_path):
    create_corpus(spark, EDGE_CASE_ROWS[6:]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert not corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_empty_input_returns_no_pieces(spark, tmp_path):
    create_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
