from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    prose,
)
from tests.support import LARGE_DATA_CONF, configured, get_physical_plan
from trackdelta.llm.ordered_packing import pack_in_order
from trackdelta.llm.packing import assemble_sequences
from trackdelta.llm.queries import default_tokenizer


def test_pieces_reconstruct_each_document_at_its_input_position(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = (
        pack_in_order(create_corpus(spark, EDGE_CASE_ROWS), default_tokenizer(), 1)
        .orderBy("position", "start")
        .collect()
    )
    for position, (doc_id, text, _) in enumerate(EDGE_CASE_ROWS):
        doc_pieces = [piece for piece in pieces if piece.position == position]
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist()
        assert token_ids == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        assert {piece.doc_id for piece in doc_pieces} == {doc_id}


def test_steps_are_full_and_follow_file_order_without_shuffling_tokens(spark, tmp_path):
    texts = [prose(n, 3 + n * 7 % 60) for n in range(900)]
    for name, predicate in dict(
        a="doc_id < 100", b="doc_id BETWEEN 100 AND 699", c="doc_id >= 700"
    ).items():
        create_corpus_from_texts(spark, texts).where(predicate).coalesce(
            1
        ).write.parquet(f"{tmp_path}/{name}")
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionNum": "1"}):
        documents_df = spark.read.parquet(f"{tmp_path}/*")
        packed_df = pack_in_order(
            documents_df,
            default_tokenizer(),
            1,
            tiers=(32, 64),
            devices=4,
            pool_bytes=5000,
        )
        assert "Exchange hashpartitioning" not in get_physical_plan(packed_df)
    pieces = packed_df.drop("ids").toPandas()
    assert (
        pieces.position.equals(pieces.doc_id)
        and np.corrcoef(pieces.position, pieces.step)[0, 1] > 0.99
    )
    assert (pieces.groupby("step").tier.nunique() == 1).all()
    assert (pieces.groupby("sequence_id")[["step", "device"]].nunique() == 1).all(
        axis=None
    )
    assert pieces.groupby(["step", "device"]).length.sum().max() == 64
    step_capacity = pieces.drop_duplicates("sequence_id").groupby("step").tier.sum()
    assert (step_capacity < 4 * 64).sum() <= 3 * 2 < len(step_capacity) / 20


def test_empty_input_returns_no_pieces_or_sequences(spark):
    pieces_df = pack_in_order(create_corpus(spark, []), default_tokenizer(), end_id=1)
    assert pieces_df.isEmpty() and assemble_sequences(pieces_df, pad_id=0).isEmpty()
