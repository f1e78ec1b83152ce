"""Ranked lexical search: exact BM25 in integer arithmetic, implemented as maximum inner-product search on ball trees.

Queries are processed in blocks of bounded size. For each block, every document is reduced to a sparse vector over the
block's terms, and corpus statistics are computed from those vectors. Each task then builds and searches a ball tree per
shard of its vectors, carrying each query's top hits across shards so that pruning becomes progressively tighter.
Document text and vectors are never shuffled; only term counts and each task's top hits are.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
)

from trackdelta.llm import balltree
from trackdelta.llm.batches import (
    lengths_to_offsets,
    split_batches,
    iter_row_ranges,
    split_words,
)
from trackdelta.llm.corpus import text_or_empty
from trackdelta.operators.joins import union_by_name
from trackdelta.operators.ranking import add_running_total, top_k
from trackdelta.sources.scratch import (
    materialise,
    materialise_with_cleanup,
    materialise_with_metrics,
)

Batches = Iterator[pa.RecordBatch]

_VECTORS_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"

# Null ids sort after all non-null ids.
_NULL_ID_SENTINEL = 2**63

# Lowercase ASCII letters and treat non-alphanumeric ASCII characters as term separators.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters k1 and b, plus size limits that bound task memory without affecting results."""

    k1_tenths: int = 8
    b_percent: int = 75
    block_bytes: int = 1 << 18
    """Target size of a query block in bytes. A block may exceed it by at most one query."""
    shard_entries: int = 1 << 18
    leaf_documents: int = balltree.LEAF_SIZE


class _QueryBlock(NamedTuple):
    """A block of queries, encoded as sparse vectors over the block's vocabulary."""

    terms: pa.Array
    queries: dict[int, tuple[np.ndarray, np.ndarray]]


class _CorpusStatistics(NamedTuple):
    n_documents: int
    n_terms: int
    weights: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into normalised terms, returned as a ragged array."""
    normalised = [
        text.translate(_NORMALISATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return split_words(pa.array(normalised, pa.large_string()))


def _block(queries: DataFrame) -> _QueryBlock:
    query_ids, texts = zip(*queries.select("query", "text").collect())
    terms, offsets = _tokenize(pa.array(texts, pa.string()))
    encoded = terms.dictionary_encode()
    term_ids_per_query = np.split(
        encoded.indices.to_numpy().astype(np.int64), offsets[1:-1]
    )
    return _QueryBlock(
        encoded.dictionary,
        {
            query_id: np.unique(term_ids, return_counts=True)
            for query_id, term_ids in zip(query_ids, term_ids_per_query)
        },
    )


def _count_terms(sought: pa.Array, batches: Batches) -> Batches:
    """Yield each document's length, the ids of the ``sought`` terms it contains, and their term frequencies."""
    for batch in split_batches(batches):
        terms, token_offsets = _tokenize(batch["text"])
        term_ids = pc.index_in(terms, sought).fill_null(-1).to_numpy()
        doc_term_keys = (
            np.repeat(np.arange(len(batch)), np.diff(token_offsets)) << 32 | term_ids
        )[term_ids >= 0]
        doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
        list_offsets = lengths_to_offsets(
            np.bincount(doc_term_keys >> 32, minlength=len(batch))
        )
        list_columns = (
            pa.ListArray.from_arrays(list_offsets, values.astype(np.int32))
            for values in (doc_term_keys, counts)
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(token_offsets), *list_columns],
            ["doc_id", "n_terms", "terms", "counts"],
        )


def _build_term_vectors(
    documents: DataFrame, block: _QueryBlock
) -> tuple[DataFrame, _CorpusStatistics]:
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    vectors_df, metrics = materialise_with_metrics(
        texts_df.mapInArrow(partial(_count_terms, block.terms), _VECTORS_SCHEMA),
        documents=count_if(col("n_terms") > 0),
        terms=F.sum("n_terms"),
    )
    idf_weights = np.zeros(len(block.terms), np.int64)
    for term_id, doc_freq in (
        vectors_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        idf_weights[term_id] = math.floor(
            1000 * math.log((2 * metrics["documents"] + 2) / (2 * doc_freq + 1))
        )
    return vectors_df.filter(size("terms") > 0), _CorpusStatistics(
        metrics["documents"], metrics["terms"], idf_weights
    )


def _build_shard_tree(
    shard: pa.RecordBatch, corpus: _CorpusStatistics, settings: SearchSettings
) -> balltree.BallNode:
    """Build a ball tree over per-term BM25 score contributions, so a query vector only needs its term counts."""
    shard, b = shard.sort_by("doc_id"), settings.b_percent
    doc_ids = [
        _NULL_ID_SENTINEL if doc_id is None else doc_id
        for doc_id in shard["doc_id"].to_pylist()
    ]
    length_norms = np.array(
        [
            100 - b + b * n * corpus.n_documents // corpus.n_terms
            for n in shard["n_terms"].to_pylist()
        ]
    )
    row_indices = pc.list_parent_indices(shard["terms"]).to_numpy()
    terms, counts = (
        shard[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    impacts = corpus.weights[terms] * (
        10**9
        * counts
        // (1000 * counts + settings.k1_tenths * length_norms[row_indices])
    )
    order = terms.argsort(kind="stable")
    return balltree.build_tree(
        doc_ids,
        row_indices[order],
        terms[order],
        impacts[order],
        settings.leaf_documents,
    )


def _search_partition(
    block: _QueryBlock,
    corpus: _CorpusStatistics,
    k: int,
    settings: SearchSettings,
    batches: Batches,
) -> Batches:
    hits: dict[int, list[balltree.Hit]] = {query_id: [] for query_id in block.queries}
    for batch in batches:
        entry_offsets = lengths_to_offsets(batch["terms"].value_lengths().to_numpy())
        for start, end in iter_row_ranges(entry_offsets, settings.shard_entries):
            tree = _build_shard_tree(batch.slice(start, end - start), corpus, settings)
            for query_id, (terms, counts) in block.queries.items():
                balltree.search(tree, terms, counts, hits[query_id], k)
    rows = [
        (query_id, None if -negated_id == _NULL_ID_SENTINEL else -negated_id, score)
        for query_id, top_hits in hits.items()
        for score, negated_id in top_hits
    ]
    if rows:
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)],
            ["query", "doc_id", "score"],
        )


def _find_top_hits(
    documents: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    block = _block(queries)
    vectors_df, corpus_stats = _build_term_vectors(documents, block)
    hits_df = vectors_df.mapInArrow(
        partial(_search_partition, block, corpus_stats, k, settings), _HITS_SCHEMA
    )
    return top_k(
        hits_df, ["query"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents matching each item's ``text``.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full text, with A-Z lowercased. Scores are
    integers (BM25 scaled by about a billion), and results match an exhaustive search. Ties are broken by ascending id,
    nulls last. Documents that score 0 are excluded, so null or empty text never matches on either side.

    Rows in both inputs are treated independently, including duplicates and rows with a null id. No other columns are
    read, and empty input gives no hits. The documents are scanned once per block of items.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = documents.sparkSession
    queries_df = items.select(
        monotonically_increasing_id().alias("query"),
        "item_id",
        text_or_empty().alias("text"),
    )
    query_bytes = octet_length("text").cast("bigint") + 1
    offsets_df = add_running_total(
        materialise(queries_df).withColumn("all", lit(0)),
        ["all"],
        ["query"],
        query_bytes,
        "end",
    )
    blocked_df = offsets_df.withColumn(
        "block", floor((col("end") - query_bytes) / settings.block_bytes)
    )
    queries_df, metrics = materialise_with_metrics(
        blocked_df, blocks=collect_set("block")
    )

    hit_dfs = [spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").filter("false")]
    for block_id in metrics["blocks"]:
        block_queries_df = queries_df.filter(col("block") == block_id)
        hit_dfs.append(
            materialise_with_cleanup(
                spark, partial(_find_top_hits, documents, block_queries_df, k, settings)
            )
        )
    return (
        union_by_name(hit_dfs)
        .join(queries_df.select("query", "item_id"), "query")
        .select("item_id", "rank", "doc_id", "score")
    )
