"""Near-duplicate document detection using an inverted index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every coordinate-value pair of its signature, and two sets match if they
collide in at least T of the K posting lists. With each set's lists sorted by length, a match must collide within the
first K - T + 1, so only that prefix is merged (prefix filtering). Collisions in the longer lists are counted by
comparing the signatures of the resulting candidate pairs. Matches are then verified against the full shingle sets.

Posting lists are processed in tiles of bounded size. Candidate pairs are generated within a task, never as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trackdelta.llm.batches import lengths_to_offsets, split_batches, row_sums
from trackdelta.llm.buckets import find_bucket_components
from trackdelta.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    checkpoint_step,
    checkpoint_and_cleanup,
    checkpoint_step_with_metrics,
    text_or_empty,
)
from trackdelta.llm.minhash import (
    VALUE_BITS,
    compute_match_threshold,
    compute_shingle_sets,
    compute_signatures,
)
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import broadcast_if_small, lookup_join, union_by_name
from trackdelta.session import get_shuffle_partitions
from trackdelta.sources.scratch import materialise

Batches = Iterator[pa.RecordBatch]

_SKETCHES_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, size bigint, digest binary, keys array<bigint>, signature binary"
_MATCHES_SCHEMA = (
    "tile bigint, seat bigint, node bigint, label bigint, partners array<bigint>"
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and candidate search parameters for near-duplicate detection."""

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    """False negative rate for a pair exactly at ``similarity``. It drops sharply for more similar pairs."""
    seed: int = 0
    tile_rows: int = 1024
    tile_shingles: int = 1 << 20
    """Each side of a tile holds about ``tile_rows`` sets or ``tile_shingles`` shingles, whichever limit is hit first."""

    @property
    def min_collisions(self) -> int:
        return compute_match_threshold(
            self.coordinates, self.similarity, self.miss_rate
        )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _to_arrow_batches(rows: Iterable[tuple], column_names: list[str]) -> Batches:
    """Convert rows of integers and integer arrays to Arrow record batches."""
    rows = iter(rows)
    while chunk := list(islice(rows, 1024)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], column_names
        )


def _compute_sketches(settings: NearDedupSettings, batches: Batches) -> Batches:
    """Compute each text's shingle set ``size``, 128-bit ``digest``, MinHash ``keys`` and byte-per-key ``signature``."""
    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        keys = compute_signatures(shingle_sets, settings.coordinates, settings.seed)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "keys": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * settings.coordinates,
                    keys.ravel(),
                ),
                "signature": [row.tobytes() for row in keys.astype(np.uint8)],
            }
        )


def _compute_prefixes(sketches: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the ``prefix`` of each set with enough shared posting lists to match, excluding singleton lists.

    ``weight`` is the total length of its shared lists, and is highest for the set at the centre of a duplicate cluster.
    """
    postings = sketches.select("node", explode("keys").alias("key"))
    shared_keys = postings.groupBy("key").count().filter("count > 1")
    posting_lists = (
        lookup_join(postings, shared_keys, "key").repartition("node").groupBy("node")
    )
    posting_lists = posting_lists.agg(
        collect_list(struct("count", "key")).alias("lists"),
        F.sum("count").alias("weight"),
    )
    n_extra_lists = size("lists") - settings.min_collisions
    prefix = F.slice(sort_array("lists")["key"], 1, n_extra_lists + 1)
    return posting_lists.filter(n_extra_lists >= 0).select(
        "node", "weight", prefix.alias("prefix")
    )


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Replicate the rows of both sides so that each left-right pair in a bucket lands in exactly one ``tile``."""
    both_sides = union_by_name(
        [left.withColumn("is_left", lit(True)), right.withColumn("is_left", lit(False))]
    )
    is_left = col("is_left")
    row_cost = greatest("size", lit(settings.tile_shingles // settings.tile_rows))

    def count_splits(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, row_cost)) / settings.tile_shingles)

    grid_sizes = both_sides.groupBy("bucket").agg(
        count_splits(is_left).alias("down"), count_splits(~is_left).alias("across")
    )
    with_grid_sizes = lookup_join(
        both_sides, grid_sizes.filter("down > 1 OR across > 1"), "bucket", "left"
    ).fillna(1, ["down", "across"])
    salt = pmod(xxhash64("node"), when(is_left, col("down")).otherwise(col("across")))
    other_salts = sequence(
        lit(0), when(is_left, col("across")).otherwise(col("down")) - 1
    )
    cell = when(is_left, array(salt, "other")).otherwise(array("other", salt))
    return with_grid_sizes.withColumn("other", explode(other_salts)).select(
        xxhash64("bucket", cell).alias("tile"),
        "is_left",
        "node",
        "label",
        "size",
        "place",
    )


def _find_tile_matches(
    rows: list[tuple], min_collisions: int, similarity: Fraction
) -> Iterator[tuple]:
    """Yield the rows of a tile that have a match. Left rows list their matches' indices (``seat``) as ``partners``."""
    tiles, is_left, nodes, labels, sizes, earlier_keys, packed_signatures = zip(*rows)
    is_left = np.array(is_left)
    labels = np.array(labels)
    sizes = np.array(sizes)
    signatures = np.frombuffer(b"".join(packed_signatures), np.uint8).reshape(
        len(rows), -1
    )
    flat_keys = np.concatenate(earlier_keys)
    earlier_key_matrix = np.full(signatures.shape, -1)
    earlier_key_matrix[
        np.repeat(np.arange(len(rows)), list(map(len, earlier_keys))),
        flat_keys >> VALUE_BITS,
    ] = flat_keys
    matches = {}
    is_matched = np.zeros(len(rows), bool)
    for row_idx in np.flatnonzero(is_left):
        min_sizes = np.minimum(sizes, sizes[row_idx])
        max_sizes = np.maximum(sizes, sizes[row_idx])
        is_similar_size = (
            min_sizes * similarity.denominator >= max_sizes * similarity.numerator
        )
        candidates = np.flatnonzero(
            ~is_left & (labels > labels[row_idx]) & is_similar_size
        )
        # Signature bytes can collide by chance, which can add false positives but never false negatives.
        candidates = candidates[
            (signatures[candidates] == signatures[row_idx]).sum(axis=1, dtype=np.uint16)
            >= min_collisions
        ]
        if len(candidates):
            # Skip pairs that also share an earlier posting list, since they are handled there.
            row_keys = earlier_keys[row_idx]
            matches[row_idx] = candidates[
                (
                    earlier_key_matrix[np.ix_(candidates, row_keys >> VALUE_BITS)]
                    != row_keys
                ).all(axis=1)
            ]
            is_matched[matches[row_idx]] = True
            is_matched[row_idx] = len(matches[row_idx]) > 0
    for row_idx in np.flatnonzero(is_matched):
        yield tiles[0], row_idx, nodes[row_idx], labels[row_idx], matches.get(
            row_idx, np.zeros(0, np.int64)
        )


def _count_collisions(settings: NearDedupSettings, batches: Batches) -> Batches:
    min_collisions = settings.min_collisions
    similarity = Fraction(settings.similarity).limit_denominator(10_000)
    tiles = groupby((row for batch in batches for row in _rows(batch)), itemgetter(0))
    matches = (
        match
        for _, rows in tiles
        for match in _find_tile_matches(list(rows), min_collisions, similarity)
    )
    return _to_arrow_batches(matches, ["tile", "seat", "node", "label", "partners"])


def _verify_tile_matches(
    rows: list[tuple], similarity: Fraction
) -> Iterator[tuple[int, int]]:
    """Verify a tile's matches by exact Jaccard similarity and yield a spanning forest of the confirmed edges."""
    _, tile_indices, nodes, labels, matches, shingle_sets = zip(*rows)
    tile_indices = np.array(tile_indices)
    labels = np.array(labels)
    sizes = np.array(list(map(len, shingle_sets)))
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_current_set = np.zeros(len(encoded.dictionary), bool)
    for row_idx, match_indices in enumerate(matches):
        candidates = np.searchsorted(tile_indices, match_indices)
        candidates = candidates[labels[candidates] != labels[row_idx]]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row_idx]] = True
        intersection_sizes = row_sums(
            in_current_set[
                np.concatenate([shingle_sets[other_idx] for other_idx in candidates])
            ],
            lengths_to_offsets(sizes[candidates]),
            np.int64,
        )
        in_current_set[shingle_sets[row_idx]] = False
        union_sizes = sizes[candidates] + sizes[row_idx] - intersection_sizes
        for other_idx in candidates[
            intersection_sizes * similarity.denominator
            >= union_sizes * similarity.numerator
        ]:
            if labels[other_idx] != labels[row_idx]:
                labels[labels == labels[other_idx]] = labels[row_idx]
                yield nodes[row_idx], nodes[other_idx]


def _verify_matches(settings: NearDedupSettings, batches: Batches) -> Batches:
    similarity = Fraction(settings.similarity).limit_denominator(10_000)
    shingled_rows = (
        (*row, shingles)
        for batch in split_batches(batches)
        for row, shingles in zip(
            _rows(batch.drop_columns("text")),
            compute_shingle_sets(batch["text"], settings.shingle_words),
        )
    )
    edges = (
        edge
        for _, rows in groupby(shingled_rows, itemgetter(0))
        for edge in _verify_tile_matches(list(rows), similarity)
    )
    return _to_arrow_batches(edges, ["node", "other"])


def _link_similar_documents(
    texts: DataFrame,
    index: DataFrame,
    settings: NearDedupSettings,
    left: DataFrame,
    right: DataFrame,
) -> DataFrame:
    """Return edges between similar documents. Signatures are compared first, so only matched texts go to the tiles."""
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    tiles = lookup_join(
        _replicate_to_tiles(left, right, settings),
        index.select("node", "prefix", "signature"),
        "node",
    ).select(
        "tile",
        "is_left",
        "node",
        "label",
        "size",
        F.slice("prefix", 1, "place").alias("earlier"),
        "signature",
    )
    tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    matches, metrics = checkpoint_step_with_metrics(
        tiles.mapInArrow(partial(_count_collisions, settings), _MATCHES_SCHEMA)
    )
    if not metrics["count"]:
        return matches.select("node", col("node").alias("other"))
    keyed_matches = materialise(
        lookup_join(matches, index.select("node", "document"), "node")
    )
    candidate_texts = apply_bloom_filter(
        texts, keyed_matches, "document"
    ).dropDuplicates(["document"])
    matches_with_text = keyed_matches.join(candidate_texts, "document").select(
        *matches.columns, "text"
    )
    matches_with_text = matches_with_text.repartition(
        n_partitions, "tile"
    ).sortWithinPartitions("tile", "seat")
    return matches_with_text.mapInArrow(
        partial(_verify_matches, settings), "node bigint, other bigint"
    )


def _assign_survivors(documents: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each row's ``document`` key, its shingle set ``size``, and its group's smallest key as ``keeper``."""
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    sketches = texts.mapInArrow(partial(_compute_sketches, settings), _SKETCHES_SCHEMA)
    sketches = checkpoint_step(
        sketches.withColumn("row", monotonically_increasing_id())
    )
    # Collapse all rows with the same shingle set into a single node.
    nodes = sketches.filter("size > 0").groupBy("digest")
    nodes, metrics = checkpoint_step_with_metrics(
        nodes.agg(F.min("row").alias("node"), F.min("document").alias("first"))
    )
    node_sketches = sketches.withColumnRenamed("row", "node")
    prefixes = _compute_prefixes(
        lookup_join(
            node_sketches,
            broadcast_if_small(nodes.select("node"), metrics["count"]),
            "node",
            "semi",
        ),
        settings,
    )
    index = checkpoint_step(
        prefixes.join(
            node_sketches.select("node", "document", "size", "signature"), "node"
        )
    )
    postings = index.select(
        "node", "weight", "size", posexplode("prefix").alias("place", "bucket")
    )
    components = find_bucket_components(
        postings, partial(_link_similar_documents, texts, index, settings)
    )
    with_components = lookup_join(nodes, components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    survivors = lookup_join(
        with_components,
        with_components.groupBy("component").agg(F.min("first").alias("keeper")),
        "component",
    )
    return lookup_join(
        sketches, survivors.select("digest", "keeper"), "digest", "left"
    ).select("document", "size", coalesce("keeper", "document").alias("keeper"))


def find_near_duplicate_groups(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``settings.similarity``. Long
    texts are not truncated; null texts and texts without words are never linked. Duplicate rows get the same result,
    and rows that share only an id are evaluated separately. ``component_id`` is null only if every id in the group is
    null. Only ``doc_id`` and ``text`` are read, and empty input produces empty output.
    """
    return _assign_survivors(documents, settings).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row with the smallest id from each group in :func:`find_near_duplicate_groups`, with all its columns."""

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_survivors(documents, settings)
            .groupBy("document", expr("document = keeper AS stays"))
            .count()
        )
        return key_counts.filter("NOT stays OR count > 1").drop("count")

    # Most rows are survivors with a unique id and text, so pass them through an anti-join instead of deduplicating them.
    duplicate_keys = checkpoint_and_cleanup(documents.sparkSession, find_duplicate_keys)
    n_duplicate_keys, n_repeated_survivors = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()
    keyed_docs = documents.select(
        document_key().alias("document"), struct("*").alias("columns")
    )
    survivors = lookup_join(
        keyed_docs,
        broadcast_if_small(duplicate_keys, n_duplicate_keys),
        "document",
        "anti",
    )
    if n_repeated_survivors:
        repeated_survivors = lookup_join(
            keyed_docs,
            broadcast_if_small(duplicate_keys.filter("stays"), n_repeated_survivors),
            "document",
            "semi",
        )
        survivors = survivors.union(repeated_survivors.dropDuplicates(["document"]))
    return survivors.select("columns.*")
