"""Order-preserving sequence packing, so that a scheduled source mix reaches the trainer in the intended order.

Each task packs its input splits one pool of documents at a time, and builds cost-balanced training steps from the
sequences of neighbouring documents. Only per-split counts are shuffled, to number the steps globally; tokens never are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
)

from trackdelta.llm.batches import split_batches
from trackdelta.llm.corpus import text_or_empty
from trackdelta.llm.packing import PIECES_SCHEMA, TIERS, Packer
from trackdelta.operators.joins import broadcast_if_small, lookup_join
from trackdelta.operators.ranking import add_running_total
from trackdelta.sources.scratch import materialise, materialise_with_metrics

Batches = Iterator[pa.RecordBatch]

# The pool size roughly bounds how far a document can move from its input position.
POOL_BYTES = 1 << 20


def _input_split_id(documents: DataFrame) -> Column:
    """Return an id for the input split that each row is read from. The ids sort in input order.

    Spark assigns files to tasks by size, so the order of a stored table is defined by its file names instead.
    """
    try:
        file_metadata = documents.metadataColumn("_metadata")
    except AnalysisException:
        return format_string("%010d", spark_partition_id())
    return format_string(
        "%s %020d", file_metadata["file_path"], file_metadata["file_block_start"]
    )


def _group_by_input_split(batches: Batches) -> Iterator[tuple[pa.Scalar, Batches]]:
    def slice_by_split() -> Batches:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["stretch"]).run_ends.to_pylist()]
            ):
                yield batch.slice(start, end - start)

    return groupby(slice_by_split(), lambda batch_slice: batch_slice["stretch"][0])


def _assign_steps(
    pieces: pa.RecordBatch, devices: int, device_tokens: int, last: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's step and device. Sequences in an incomplete step get step -1, unless ``last`` is set."""
    _, first_rows, sequence_index = np.unique(
        pieces["sequence_id"], return_index=True, return_inverse=True
    )
    tiers, positions = (
        pieces[name].to_numpy()[first_rows] for name in ("tier", "position")
    )
    costs = np.bincount(sequence_index, pieces["length"].to_numpy() ** 2)
    groups = []
    for tier in np.unique(tiers):
        ranked = np.flatnonzero(tiers == tier)
        ranked = ranked[np.lexsort((positions[ranked], -costs[ranked]))]
        step_size = devices * max(device_tokens // tier, 1)
        groups += [
            ranked[start : start + step_size]
            for start in range(
                0, len(ranked) - (0 if last else step_size - 1), step_size
            )
        ]
    steps = np.full(len(first_rows), -1)
    device_ids = np.zeros(len(first_rows), np.int32)
    for step, group in enumerate(
        sorted(groups, key=lambda group: positions[group].mean())
    ):
        round_index, slot = divmod(np.arange(len(group)), devices)
        steps[group], device_ids[group] = step, np.where(
            round_index % 2, devices - 1 - slot, slot
        )
    return steps[sequence_index], device_ids[sequence_index]


def _add_step_columns(
    pools: Iterable[pa.RecordBatch], devices: int, device_tokens: int
) -> Batches:
    """Add ``step`` and ``device`` to each pool's pieces. Sequences in incomplete steps carry over to the next pool."""
    carryover, n_steps, pools = [], 0, iter(pools)
    next_pool = next(pools, None)
    while next_pool is not None:
        pieces = pa.concat_batches([*carryover, next_pool])
        next_pool = next(pools, None)
        steps, device_ids = _assign_steps(
            pieces, devices, device_tokens, last=next_pool is None
        )
        yield pieces.append_column("step", steps + n_steps).append_column(
            "device", device_ids
        ).filter(steps >= 0)
        carryover = [pieces.filter(steps < 0)]
        n_steps = n_steps + steps.max() + 1


def pack_in_order(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack like :func:`pack_documents`, adding each piece's input row ``position``, ``step`` and ``device``.

    Positions and steps are 0-based and contiguous, and steps follow input order. Duplicate rows can therefore be told
    apart, and stay as far apart in training as in the input. A step gives each device up to ``max(tiers)`` tokens, all
    from one tier; a task's last step in each tier may be incomplete. Null, empty and long texts, null ids, other
    columns and empty input are handled as in :func:`pack_documents`.
    """
    packer = Packer(documents.sparkSession, tokenizer_path, end_id, tiers)

    def pack_pools(batches: Batches) -> Batches:
        n_rows = 0
        for pool in split_batches(batches, pool_bytes):
            pieces, row_indices = packer.pack(pool)
            yield pieces.append_column("position", row_indices + n_rows)
            n_rows += len(pool)

    def pack_partition(batches: Batches) -> Batches:
        for split_id, batch_slices in _group_by_input_split(batches):
            for pieces in _add_step_columns(
                pack_pools(batch_slices), devices, max(tiers)
            ):
                yield pieces.append_column("stretch", pa.repeat(split_id, len(pieces)))

    texts = documents.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        _input_split_id(documents).alias("stretch"),
    )
    pieces = materialise(
        texts.mapInArrow(
            pack_partition,
            f"{PIECES_SCHEMA}, position bigint, step bigint, device int, stretch string",
        )
    )
    index_cols = ("position", "step")
    split_sizes = pieces.groupBy("stretch").agg(
        lit(0).alias("all"), *((F.max(n) + 1).alias(f"n_{n}") for n in index_cols)
    )
    for name in index_cols:
        split_sizes = add_running_total(
            split_sizes, ["all"], ["stretch"], col(f"n_{name}"), f"end_{name}"
        )
    offsets = split_sizes.select(
        "stretch",
        *(expr(f"end_{name} - n_{name} AS first_{name}") for name in index_cols),
    )
    offsets, metrics = materialise_with_metrics(offsets, count=count("*"))
    global_indices = {name: col(name) + col(f"first_{name}") for name in index_cols}
    numbered = lookup_join(
        pieces, broadcast_if_small(offsets, metrics["count"]), "stretch"
    ).withColumns(global_indices)
    return numbered.drop(*offsets.columns)
