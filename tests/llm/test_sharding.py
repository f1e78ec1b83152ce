from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_corpus
from tests.support import assert_same_rows
from trackdelta.llm.queries import document_shards
from trackdelta.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(n_shards):
    keys = [*range(-50, 200), -(2**63), 2**63 - 1]
    assert jump_hash(np.array(keys), n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys
    ]


def test_adding_a_shard_moves_rows_evenly_and_only_to_the_new_shard(spark):
    move_counts = (
        find_moved_rows(spark.range(90_000, numPartitions=2), "id", 8, 9)
        .groupBy("shard", "new_shard")
        .count()
        .collect()
    )
    assert sorted(row[:2] for row in move_counts) == [(shard, 8) for shard in range(8)]
    assert all(row["count"] == pytest.approx(1250, rel=0.1) for row in move_counts)


def test_manifest_includes_all_edge_case_rows_with_contiguous_slots(spark, tmp_path):
    create_corpus(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = document_shards(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, _ in EDGE_CASE_ROWS:
        content = (text or "").encode()
        shards = [reference_jump_hash(doc_id or 0, n) for n in (8, 9)]
        expected.append((doc_id, len(content) + 1, zlib.crc32(content), "key", *shards))
    assert_same_rows([(*row[:5], row.grown_shard) for row in manifest], expected)
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_written_shards_match_shard_assignments(spark, tmp_path):
    documents = create_corpus(spark, EDGE_CASE_ROWS)
    write_shards(documents, "source", 4, f"{tmp_path}/shards")
    assigned_df = assign_shards(documents, "source", 4)
    assert assigned_df.columns == documents.columns
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(assigned_df.columns)
    assert_same_rows(written_df.drop("slot"), assigned_df.drop("slot"))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_corpus(spark, []), "doc_id", 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(create_corpus(spark, []), "doc_id", 0)


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(create_corpus(spark, []), "doc_id", 4, f"{tmp_path}/shards")
    assert (tmp_path / "shards").is_dir() and not list(tmp_path.glob("shards/shard=*"))
