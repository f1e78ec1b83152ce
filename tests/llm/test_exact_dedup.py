from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.support import EDGE_CASE_ROWS, create_corpus, run_corpus_sql
from tests.support import assert_same_rows, configured
from trackdelta.llm import exact_dedup
from trackdelta.llm.exact_dedup import ExactDeduplicator
from trackdelta.llm.queries import exact_duplicates
from trackdelta.sources import files
from trackdelta.statements import load_statement

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def expected_dedup_results(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in ids_by_text.values()
        for index, doc_id in enumerate(ids)
    ]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        run_corpus_sql(sample_dir, load_statement("exact_duplicates")),
    )


def test_state_survives_restarts_and_hash_collisions_drop_no_rows(spark, tmp_path):
    def weak_digest(content):
        return (length(content) % 2).cast("string").cast("binary")

    source_dir = f"{tmp_path}/landed texts"
    new_rows = [(0, "one", "a"), (20, "One", "a"), (21, " one", "a"), (22, " ", "a")]
    for rows in (EDGE_CASE_ROWS, new_rows):
        create_corpus(spark, rows).write.parquet(source_dir, mode="append")
        deduplicator = ExactDeduplicator(
            spark, source_dir, f"{tmp_path}/state", weak_digest
        )
        query = deduplicator.start()
        query.awaitTermination()
    assert query.lastProgress.numInputRows == len(new_rows)
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    expected = expected_dedup_results(EDGE_CASE_ROWS + new_rows)
    assert_same_rows(deduplicator.verdicts().select(RESULT_COLUMNS), expected)
    assert deduplicator.ledger().filter("is_new").count() == 2
    assert_same_rows(
        deduplicator.kept_documents().select("doc_id", "row"),
        [(row[0], "row") for row in expected if row[3]],
    )


def test_files_sharing_a_slot_are_not_ingested_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILE_SLOTS", 1)
    rows = [(1, "a", "a"), (2, "b", "a"), (3, "a", "a"), (4, "c", "a")]
    deduplicator = ExactDeduplicator(spark, f"{tmp_path}/landed", str(tmp_path))
    for batch in (rows[:2], rows[2:]):
        create_corpus(spark, batch).write.parquet(f"{tmp_path}/landed", mode="append")
        deduplicator.start().awaitTermination()
    assert_same_rows(
        deduplicator.verdicts().select(RESULT_COLUMNS), expected_dedup_results(rows)
    )


def test_processed_file_without_digest_match_is_not_reread(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "FILE_SLOTS", 1 << 60)
    rows = [(1, "a", "a"), (2, "b", "a"), (3, "b", "a")]
    source_dir = tmp_path / "landed"
    deduplicator = ExactDeduplicator(spark, str(source_dir), str(tmp_path))
    create_corpus(spark, rows[:1]).write.parquet(str(source_dir))
    deduplicator.start().awaitTermination()
    for file in source_dir.glob("*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"no longer Parquet")
    create_corpus(spark, rows[1:]).write.parquet(str(source_dir), mode="append")
    deduplicator.start().awaitTermination()
    assert_same_rows(
        deduplicator.verdicts().select(RESULT_COLUMNS), expected_dedup_results(rows)
    )


def test_batch_replay_after_crash_is_idempotent_and_missing_checkpoint_raises(
    spark, tmp_path, monkeypatch
):
    def make_folder_then_crash(*args, original_make_folder=files.make_folder):
        original_make_folder(*args)
        raise RuntimeError("crash made up for the test")

    rows = [(1, "a", "a"), (2, "b", "a"), (3, "a", "a")]
    deduplicator = ExactDeduplicator(spark, f"{tmp_path}/landed", str(tmp_path))
    create_corpus(spark, rows[:2]).write.parquet(f"{tmp_path}/landed")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "make_folder", make_folder_then_crash)
        deduplicator.start().awaitTermination()
    create_corpus(spark, rows[2:]).write.parquet(f"{tmp_path}/landed", mode="append")
    deduplicator.start().awaitTermination()
    assert_same_rows(
        deduplicator.verdicts().select(RESULT_COLUMNS), expected_dedup_results(rows)
    )

    (tmp_path / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError):
        deduplicator.start()


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert exact_duplicates(spark, str(tmp_path)).isEmpty()
