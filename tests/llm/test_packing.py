from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_corpus
from trackdelta.llm.packing import (
    assemble_sequences,
    balance_steps,
    pack_documents,
    plan_sequences,
)
from trackdelta.llm.queries import default_tokenizer, packed_sequences
from trackdelta.llm.tokenizing import TextEncoder


def reference_token_ids(texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*"aZÉßÿΣİ.,!?'s1 \n\t\x1c ́夜", "<|endoftext|>", "<|ENDOFTEXT|>", "The"]
    )

    @settings(deadline=None, database=None)
    @given(
        st.lists(
            st.lists(fragments, max_size=30).map("".join) | st.text(),
            min_size=1,
            max_size=5,
        )
    )
    def check(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [row.tolist() for row in np.split(token_ids, offsets[1:-1])] == expected

    check()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 80), max_size=60))
def test_plan_covers_each_token_once_and_pads_only_last_sequence(lengths):
    sequences = list(plan_sequences(lengths, [8, 16, 32]))
    padding = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in sequences
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0
    planned = [
        (p.document, p.start + n)
        for _, pieces in sequences
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(planned) == [
        (document, n) for document, length in enumerate(lengths) for n in range(length)
    ]


def test_short_documents_fill_long_sequences_before_using_smaller_tier():
    planned = [
        (tier, [piece.length for piece in pieces])
        for tier, pieces in plan_sequences([26, 6, 5, 3], [8, 32])
    ]
    assert planned == [(32, [26, 6]), (8, [5, 3])]


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    pieces_df = balance_steps(
        pack_documents(create_corpus(spark, EDGE_CASE_ROWS), default_tokenizer(), 1)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=0).collect()
    }
    assert all(len(row.ids) == 4 * row.tier for row in sequences.values())
    unpacked = Counter()
    for piece in pieces_df.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        token_ids = np.frombuffer(sequence.ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        unpacked.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(token_ids, piece.start)
        )
    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, reference_token_ids(texts))
    assert unpacked == Counter(
        (doc_id, len(token_ids), *token)
        for doc_id, token_ids in expected
        for token in enumerate(token_ids)
    )


def test_packing_minimises_padding_and_balances_device_load(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    token_ids = dict(zip(documents["doc_id"], reference_token_ids(documents["text"])))
    doc_lengths = Counter()
    sequence_lengths = Counter()
    costs = defaultdict(Counter)
    for piece in (
        packed_sequences(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.tier]
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
        costs[piece.tier, piece.step][piece.device] += piece.length**2
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert {tier for _, tier in sequence_lengths} == {512, 1024, 2048}
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1
    used_compute = sum(step.total() for step in costs.values())
    allocated_compute = sum(8 * max(step.values()) for step in costs.values())
    assert used_compute > 0.95 * allocated_compute


def test_empty_input_returns_no_pieces(spark):
    assert balance_steps(
        pack_documents(create_corpus(spark, []), default_tokenizer(), 1)
    ).isEmpty()
