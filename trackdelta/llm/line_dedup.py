"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

Each distinct line is normalised and given a SimHash fingerprint. Lines that share a fingerprint block and are close in
length and Hamming distance are linked if their character-level edit similarity meets the threshold. The first
occurrence in each connected component is kept. Non-matching pairs are filtered inside the join and never materialised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, digits, punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from trackdelta.functions.evaluation import evaluate_once, without_codegen
from trackdelta.llm import simhash
from trackdelta.llm.buckets import find_bucket_components
from trackdelta.llm.corpus import (
    document_key,
    checkpoint_step,
    checkpoint_and_cleanup,
    checkpoint_step_with_metrics,
)
from trackdelta.llm.edit_distance import max_allowed_edits, is_within_edit_distance
from trackdelta.operators import joins
from trackdelta.operators.bloom import prefilter_by_keys, apply_bloom_filter
from trackdelta.operators.joins import (
    broadcast_if_small,
    lookup_join,
    union_by_name,
    tiled_join,
)
from trackdelta.sources.scratch import materialise, materialise_with_metrics, release

# Exact duplicates are identified by these two 64-bit hashes.
_DIGEST_COLUMNS = ["high", "low"]

# SimHash features are a line's words, excluding very short ones, which most lines share. Lines with few words or no
# spaces use byte n-grams instead. Borderline lines get both fingerprints, so they can match lines of either kind.
_SHORTEST_WORD, _RUN_BYTES = 4, 5
_ENOUGH_WORDS, _FEW_WORDS = 7, 10
_UNSPACED_WORD_BYTES = 16

_WORD_CHARS = r"\p{L}\p{M}\p{N}"

# Java regex uses a lookup table for listed Latin-1 characters, which is cheaper than ranges or Unicode categories.
_COMMON_CHARS = f"{ascii_lowercase}ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ{digits} "
_SEPARATOR_CHARS = re.escape(f"{punctuation} ")
_CLAUSE_PATTERN = f"([{_COMMON_CHARS}]*(?:(?![{_SEPARATOR_CHARS}])[{_WORD_CHARS}]+[{_COMMON_CHARS}]*)*+)(?:[{_SEPARATOR_CHARS}]+|[^{_WORD_CHARS}]*)"


@dataclass(frozen=True)
class LineDedupSettings:
    """Similarity threshold and candidate search parameters for line deduplication.

    More blocks improve recall near the threshold. Each extra feature per block (``word_voters``, ``run_voters``) makes
    block collisions between unrelated lines about 20 times rarer, so increase both for billions of distinct lines.
    """

    min_similarity: float = 0.8
    word_blocks: int = 12
    word_voters: int = 5
    run_blocks: int = 20
    run_voters: int = 4
    hamming_share: float = 0.3
    """Maximum fraction of differing fingerprint bits for a pair to be compared. Unrelated lines differ in half."""
    tile_rows: int = 256


def normalised_words(line: Column) -> Column:
    """Split a line into lowercase alphanumeric tokens, using one regex match per clause rather than per word."""
    return array_remove(
        split(regexp_replace(lower(line), _CLAUSE_PATTERN, "$1 "), " "), ""
    )


def _with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in _DIGEST_COLUMNS}
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator expression so that Spark does not recompute it at every reference."""
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed_docs = _with_column_evaluated_once(
        documents.select("doc_id", col("text").cast("string")),
        "document",
        document_key(),
    )
    return keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _hash_word_feature(word: Column) -> Column:
    # Spark evaluates lambda bodies in interpreted mode, where ``if`` is cheaper than ``when``.
    return call_function(
        "if",
        octet_length(word) >= _SHORTEST_WORD,
        xxhash64(word),
        lit(simhash.NEUTRAL_HASH),
    )


def _hash_byte_ngrams(words: Column) -> Column:
    """Hash the byte n-grams of the concatenated words, including the partial n-grams at both ends."""

    def hash_ngrams(text_bytes: Column) -> Column:
        starts = sequence(lit(1), length(text_bytes))
        return transform(
            starts, lambda start: xxhash64(substr(text_bytes, start, lit(_RUN_BYTES)))
        )

    return evaluate_once(
        concat(lit(" " * (_RUN_BYTES - 1)), array_join(words, "")).cast("binary"),
        hash_ngrams,
    )


def fingerprint_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Fingerprint each distinct line that contains a letter or digit.

    Returns one row per line and fingerprint ``kind``, with the digest, ``copies``, ``node`` and ``fingerprint``.
    """
    lines = documents.select(
        explode(split(col("text").cast("string"), "\n")).alias("line")
    )
    distinct_lines = _with_digest(lines.groupBy("line").agg(count("*").alias("copies")))
    # Hash words as they are tokenised. Carrying them costs more than re-tokenising the few lines that need n-grams.
    words = normalised_words(col("line"))
    n_words = size("votes")
    n_features = size("voters")
    features = _with_column_evaluated_once(
        distinct_lines, "votes", transform(words, _hash_word_feature)
    )
    features = _with_column_evaluated_once(
        features, "voters", simhash.prepare_feature_hashes(col("votes"))
    )
    is_unspaced = octet_length("line") > _UNSPACED_WORD_BYTES * n_words
    needs_ngrams = ((n_features <= _FEW_WORDS) | is_unspaced) & (n_words > 0)
    features = _with_column_evaluated_once(
        features,
        "run_ring",
        when(needs_ngrams, simhash.prepare_feature_hashes(_hash_byte_ngrams(words))),
    )
    features = _with_column_evaluated_once(
        features, "word_ring", when(n_features >= _ENOUGH_WORDS, col("voters"))
    )
    fingerprints = features.select(
        *_DIGEST_COLUMNS,
        without_codegen(col("copies")).alias("copies"),
        monotonically_increasing_id().alias("node"),
        simhash.fingerprint(
            col("word_ring"), settings.word_blocks, settings.word_voters
        ).alias("by_words"),
        simhash.fingerprint(
            col("run_ring"), settings.run_blocks, settings.run_voters
        ).alias("by_runs"),
    )
    exploded = posexplode(array("by_words", "by_runs")).alias("kind", "fingerprint")
    return fingerprints.select(*_DIGEST_COLUMNS, "copies", "node", exploded).filter(
        "fingerprint[0] IS NOT NULL"
    )


def _explode_blocks(nodes: DataFrame) -> DataFrame:
    """Return one row per distinct block (``bucket``), with its sorted index (``place``) and bitmask (``bit``)."""
    blocks = posexplode(sort_array(array_distinct("fingerprint"))).alias(
        "place", "bucket"
    )
    return nodes.select("*", blocks).withColumn("bit", expr("shiftleft(1L, place)"))


def _filter_shared_blocks(nodes: DataFrame) -> DataFrame:
    """Return the fingerprints that share a block with another, with a bitmask of those blocks as ``shared``.

    A few false positives are possible: large corpora go through a Bloom filter, and bit positions wrap around at 64.
    """
    bucket_counts = (
        nodes.select(explode(array_distinct("fingerprint")).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    shared_buckets, metrics = checkpoint_step_with_metrics(
        bucket_counts.filter("count > 1").select("bucket")
    )
    shared_blocks = prefilter_by_keys(
        _explode_blocks(nodes), shared_buckets, "bucket", metrics["count"]
    )
    return checkpoint_step(
        shared_blocks.groupBy(*nodes.columns).agg(bit_or("bit").alias("shared")),
        dictionary=False,
    )


def _build_postings(candidates: DataFrame) -> DataFrame:
    """Build one posting per line and shared block. Fingerprints are large, so postings only reference them by key."""
    postings = _explode_blocks(candidates).filter("shared & bit != 0")
    return postings.select(
        "node", "kind", col("copies").alias("weight"), "place", "bucket"
    )


def _link_similar_lines(
    texts: DataFrame, settings: LineDedupSettings, left: DataFrame, right: DataFrame
) -> DataFrame:
    def with_text(side: DataFrame) -> DataFrame:
        # Each node is in few buckets, so the join keys are not skewed and both sides can reuse one shuffle of the texts.
        return side.hint("shuffle_hash").join(texts, ["node", "kind"]).drop("kind")

    def with_other_text(side: DataFrame) -> DataFrame:
        return with_text(side).withColumnsRenamed(
            {name: f"other_{name}" for name in ["label", *texts.columns]}
        )

    member_columns = ["bucket", "node", "kind", "label"]
    left = left.select(*member_columns, "place")
    right = right.select(*member_columns)
    left_fingerprint = col("fingerprint")
    right_fingerprint = col("other_fingerprint")
    max_edits = max_allowed_edits(
        col("length"), col("other_length"), settings.min_similarity
    )
    distance = simhash.hamming_share(
        left_fingerprint,
        right_fingerprint,
        max(settings.word_blocks, settings.run_blocks),
    )
    is_candidate = (F.abs(col("length") - col("other_length")) <= max_edits) & (
        distance <= settings.hamming_share
    )
    # Compare a pair that shares several blocks only once, in its lowest shared bucket.
    is_first_bucket = (col("place") == 0) | (
        col("bucket") == array_min(array_intersect(left_fingerprint, right_fingerprint))
    )
    # The alignment can depend on argument order, so sort the texts to make the result independent of node order.
    sorted_pair = array(least("text", "other_text"), greatest("text", "other_text"))
    is_similar = when(
        is_candidate & is_first_bucket,
        evaluate_once(
            sorted_pair,
            lambda pair: is_within_edit_distance(pair[0], pair[1], max_edits),
        ),
    )
    join_condition = (col("label") < col("other_label")) & is_similar
    pairs = tiled_join(
        left,
        right,
        "bucket",
        settings.tile_rows,
        where=join_condition,
        widen=(with_text, with_other_text),
    )
    return pairs.select("node", "other_node")


def _find_occurrences(
    documents: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Locate all occurrences of exact duplicates and ``candidates``. Only candidates carry their text, as ``line``."""
    exact_duplicates, candidates = (
        df.select(*_DIGEST_COLUMNS, "node")
        for df in (nodes.filter("copies > 1"), candidates)
    )
    lookup = union_by_name(
        [exact_duplicates, candidates.withColumn("compared", lit(True))]
    ).groupBy(*_DIGEST_COLUMNS, "node")
    lookup, metrics = materialise_with_metrics(
        lookup.agg(F.max("compared").alias("compared")), count=count("*")
    )
    lines = _with_digest(_explode_lines(documents))
    if metrics["count"] > joins.BROADCAST_ROWS:
        lines = apply_bloom_filter(lines, lookup, _DIGEST_COLUMNS)
    occurrences = lookup_join(
        lines, broadcast_if_small(lookup, metrics["count"]), _DIGEST_COLUMNS
    )
    line = when(col("compared"), col("line")).alias("line")
    return checkpoint_step(
        occurrences.select("document", "line_no", "node", line), dictionary=False
    )


def find_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return the ``document`` and ``line_no`` of each duplicate line, with the retained occurrence as ``kept``.

    See :func:`remove_repeated_lines`.
    """
    nodes = checkpoint_step(fingerprint_lines(documents, settings), dictionary=False)
    candidates = _filter_shared_blocks(nodes)
    occurrences = _find_occurrences(documents, nodes, candidates)
    release(nodes)
    lines = occurrences.select("node", "line").dropna().dropDuplicates(["node"])
    texts = lines.select(
        "node", array_join(normalised_words(col("line")), " ").alias("text")
    )
    texts = texts.join(candidates.select("node", "kind", "fingerprint"), "node")
    texts = materialise(texts.withColumn("length", length("text")), dictionary=False)
    components = find_bucket_components(
        _build_postings(candidates), partial(_link_similar_lines, texts, settings)
    )

    with_components = lookup_join(
        occurrences, components.hint("shuffle_hash"), "node", "left"
    )
    grouped = with_components.select(
        "document", "line_no", coalesce("component", "node").alias("group")
    )
    position = struct("document", "line_no")
    first_occurrences = grouped.groupBy("group").agg(F.min(position).alias("kept"))
    return (
        lookup_join(grouped, first_occurrences.hint("shuffle_hash"), "group")
        .filter(position != col("kept"))
        .drop("group")
    )


def remove_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return each row as the struct ``original``, with its deduplicated ``text`` and the ``removed`` line numbers.

    Lines are normalised to lowercase words separated by single spaces. Two lines are similar if 1 - edit distance /
    max length is at least ``settings.min_similarity``, always measured in characters. Lines that are equal after
    normalisation are always detected, similar lines nearly always, and no other pairs are linked. Each duplicate
    group keeps its first line in the document with the smallest id; null ids sort last.

    Lines without a letter or digit are always kept, null and empty texts are unchanged, and a text may lose all its
    lines. Long lines are not truncated. Rows with the same id and text are treated as one document and get the same
    result. Other columns pass through regardless of their names, and empty input produces empty output.
    """

    def collect_removed_lines() -> DataFrame:
        # Spark uses a sort-based aggregation here, which is much faster when the grouping key starts with a number.
        duplicates = find_repeated_lines(documents, settings).groupBy(
            "document.text_hash", "document"
        )
        return duplicates.agg(
            sort_array(collect_set("line_no")).alias("removed")
        ).select("document", "removed")

    removals = checkpoint_and_cleanup(documents.sparkSession, collect_removed_lines)
    removals = broadcast_if_small(
        removals, removals.agg(F.sum(size("removed"))).first()[0] or 0
    )
    keyed_docs = documents.select(
        document_key().alias("document"), struct("*").alias("original")
    )
    text = col("original.text").cast("string")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    deduplicated_text = evaluate_once(split(text, "\n"), join_remaining_lines)
    return lookup_join(keyed_docs, removals, "document", "left").select(
        "original",
        when(isnull("removed"), text).otherwise(deduplicated_text).alias("text"),
        coalesce("removed", array()).alias("removed"),
    )
