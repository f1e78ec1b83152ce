"""Hierarchical packing of documents into sequences of several context sizes (based on Yao et al., 2025).

Each document is routed to the shortest tier that fits it. Tiers are packed with best-fit decreasing, longest tier
first, and the remaining gaps are filled from the shorter tiers. Each task packs bounded pools of documents as it
tokenizes them, so no text or tokens are shuffled. Sequences from all pools are then grouped into cost-balanced
training steps.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    greatest,
    lit,
    rpad,
    struct,
    when,
)

from trackdelta.llm.batches import split_batches
from trackdelta.llm.corpus import text_or_empty
from trackdelta.llm.tokenizing import TextEncoder
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.ranking import add_row_number
from trackdelta.sources.scratch import materialise

TIERS = (512, 1024, 2048)
POOL_BYTES = 4 << 20

PIECES_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, tier bigint, offset bigint, ids binary"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_first = itemgetter(0)


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


Window = tuple[int, list[Piece]]
"""A sequence's remaining capacity and the pieces packed into it."""


def _pack_best_fit(pieces: list[Piece], tier: int) -> list[Window]:
    """Pack pieces, sorted by ascending length, using best-fit decreasing. Return the windows fullest first."""
    windows: list[Window] = []
    for piece in reversed(pieces):
        index = bisect_left(windows, piece.length, key=_first)
        capacity, packed = windows.pop(index) if index < len(windows) else (tier, [])
        packed.append(piece)
        insort(windows, (capacity - piece.length, packed), key=_first)
    return windows


def _fill_gaps(
    windows: list[Window], shorter_pieces: list[Piece]
) -> Iterator[list[Piece]]:
    """Fill each window's remaining capacity from the sorted list ``shorter_pieces``, which is modified in place.

    The longest piece that fits is added whole. If none fits, the shortest is split, which confines splits to few
    documents. If no pieces remain, the emptiest window is unpacked and its pieces are reused.
    """
    pending = deque(windows)
    while pending:
        capacity, packed = pending.popleft()
        while capacity and (shorter_pieces or pending):
            if not shorter_pieces:
                shorter_pieces.extend(sorted(pending.pop()[1]))
            if n_fitting := bisect_right(shorter_pieces, capacity, key=_first):
                piece = shorter_pieces.pop(n_fitting - 1)
            else:
                piece, shorter_pieces[0] = shorter_pieces[0].cut(capacity)
            packed.append(piece)
            capacity -= piece.length
        yield packed


def plan_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each sequence's tier and pieces for the given document lengths. Only the last may be partly filled."""
    tier_sizes = sorted({0, *tiers})
    max_tier = max(tiers)
    pending = sorted(
        Piece(min(max_tier, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, max_tier)
    )
    while pending:
        tier_index = bisect_left(tier_sizes, pending[-1].length)
        tier = tier_sizes[tier_index]
        n_shorter = bisect_right(pending, tier_sizes[tier_index - 1], key=_first)
        pending, tier_pieces = pending[:n_shorter], pending[n_shorter:]
        for pieces in _fill_gaps(_pack_best_fit(tier_pieces, tier), pending):
            yield tier, pieces


class Packer:
    """Tokenizes and packs pools of documents. Each task gets its own copy, with its own sequence counter."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int,
        tiers: Sequence[int],
    ):
        if not tiers or min(tiers) < 1:
            raise ValueError("tiers must be positive context sizes")
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._end_id, self._tiers = end_id, tiers
        self._encoder, self._n_sequences = None, 0

    def pack(self, pool: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the packed pieces and, for each piece, the index of its source row in ``pool``."""
        self._encoder = self._encoder or TextEncoder(self._definition.value)
        ids, doc_offsets = self._encoder.encode(pool["text"])
        ids = np.insert(ids, doc_offsets[1:], self._end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        lengths = np.diff(doc_offsets).tolist()
        partition_id = TaskContext.get().partitionId()
        rows, token_bytes = [], []
        for tier, pieces in plan_sequences(lengths, self._tiers):
            offset = 0
            for length, document, start in pieces:
                rows.append(
                    (
                        document,
                        lengths[document],
                        start,
                        length,
                        partition_id << 32 | self._n_sequences,
                        tier,
                        offset,
                    )
                )
                token_start = doc_offsets[document] + start
                token_bytes.append(ids[token_start : token_start + length].tobytes())
                offset += length
            self._n_sequences += 1
        row_indices, *int_columns = np.array(rows, np.int64).T
        columns = [
            pool["doc_id"].take(row_indices),
            *map(pa.array, int_columns),
            pa.array(token_bytes),
        ]
        return (
            pa.record_batch(
                columns, [column.split()[0] for column in PIECES_SCHEMA.split(",")]
            ),
            row_indices,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the tokens into sequences. Return one row per document piece.

    A piece is a span of ``length`` tokens beginning at ``start`` in document ``doc_id``, which has ``doc_tokens``
    tokens in total. It is placed at ``offset`` in ``sequence_id``, whose context size is ``tier``, and ``ids`` holds
    its token ids as little-endian 32-bit integers. Each pool of ``pool_bytes`` of text produces at most one partly
    filled sequence. Sequence ids are unique but not contiguous.

    A null or empty text produces only ``end_id``, and a long text is split at multiples of the longest tier. Every row
    is packed, including duplicates and rows with a null id; ties in length are broken deterministically. Other columns
    are not read, and empty input gives an empty result. The tokenizer file is read on the driver only.
    """
    packer = Packer(documents.sparkSession, tokenizer_path, end_id, tiers)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (packer.pack(pool)[0] for pool in split_batches(batches, pool_bytes))

    return documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(pack_partition, PIECES_SCHEMA)


def balance_steps(
    pieces: DataFrame, devices: int = 8, device_tokens: int = max(TIERS)
) -> DataFrame:
    """Add each piece's training ``step``, numbered within its tier, and ``device``. Both are assigned per sequence.

    A step gives each device ``device_tokens`` tokens from one tier. Sequences are ranked by attention cost, the sum of
    their squared piece lengths. Consecutive sequences share a step and are assigned to devices in snake order to avoid
    stragglers. Only the last step of a tier may be incomplete. All columns of ``pieces`` are materialised once and
    shuffled, so drop ``ids`` first if it is not needed.
    """
    pieces = materialise(pieces.drop("step", "device"))
    costs = pieces.groupBy("tier", "sequence_id").agg(
        F.sum(col("length") * col("length")).alias("cost")
    )
    ranked = add_row_number(costs, ["tier"], [desc("cost"), "sequence_id"], "place")
    slot = (col("place") - 1) % devices
    round_index = expr(f"(place - 1) DIV {devices}")
    steps = ranked.select(
        "sequence_id",
        floor(round_index / greatest(expr(f"{device_tokens} DIV tier"), lit(1))).alias(
            "step"
        ),
        when(round_index % 2 == 0, slot)
        .otherwise(devices - 1 - slot)
        .cast("int")
        .alias("device"),
    )
    return lookup_join(pieces, steps, "sequence_id")


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate the pieces from :func:`balance_steps` into one row per sequence.

    Each row has the token ``ids``, padded to the tier size, and the piece ``offsets``. Empty input gives no rows.
    """
    keys = ["tier", "step", "device", "sequence_id"]
    sequences = pieces.groupBy(*keys).agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_bytes = (col("tier") * _TOKEN_ID_DTYPE.itemsize).cast("int")
    padded = rpad(ids, n_bytes, lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()))
    return sequences.select(
        *keys, padded.alias("ids"), col("pieces.offset").alias("offsets")
    )
