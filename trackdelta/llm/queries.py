"""Run the corpus operators with production settings on a directory holding ``documents`` and its related tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, octet_length, size

from trackdelta.llm.corpus import is_in_fold, read_corpus_table, text_or_empty
from trackdelta.llm.exact_dedup import ExactDeduplicator
from trackdelta.llm.language_model import score_documents, train_language_model
from trackdelta.llm.lexical_search import search_documents
from trackdelta.llm.line_dedup import remove_repeated_lines
from trackdelta.llm.mixing import assign_cyclic_weights, plan_source_mix
from trackdelta.llm.near_dedup import NearDedupSettings, find_near_duplicate_groups
from trackdelta.llm.neighbours import build_index, search
from trackdelta.llm.packing import balance_steps, pack_documents
from trackdelta.llm.quality import quality_score, train_quality_model
from trackdelta.llm.secret_scan import (
    COMMON_WORDS,
    get_frequent_words,
    scan_secrets,
    train_secret_model,
)
from trackdelta.llm.sharding import assign_shards, compute_shard_id
from trackdelta.llm.starter_findings import generate_synthetic_findings
from trackdelta.sources.scratch import materialise, new_scratch_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 1


def default_tokenizer() -> str:
    """Return the path of the word-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the top ``k`` by cosine, querying with ids that are multiples of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return a manifest of each document's size, checksum, shard and slot, plus its shard under ``n_shards + 1``."""
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest, "doc_id", n_shards)
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id(sharded_df, "doc_id", n_shards + 1)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram baseline, holding out 1/7."""
    documents = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    return score_documents(model, documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_secrets(
    spark: SparkSession, data_dir: str, findings: DataFrame | None = None
) -> DataFrame:
    """Return the credentials found in each document, with their spans. The ``source`` column is used as the path.

    The forest classifier is trained on reviewed ``findings`` if provided, and on synthetic findings otherwise.
    """
    documents = read_corpus_table(spark, data_dir)
    findings = generate_synthetic_findings(documents) if findings is None else findings
    model = train_secret_model(
        findings, [*COMMON_WORDS, *get_frequent_words(documents)]
    )
    return scan_secrets(documents, model, path="source")


def exact_duplicates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept from its duplicate group. With ``state_dir``, reruns read only new files."""
    deduplicator = ExactDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        state_dir or new_scratch_path(spark, "dedup"),
    )
    deduplicator.start().awaitTermination()
    return deduplicator.verdicts().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, along with the removed line numbers."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "original.doc_id",
        "text",
        size("removed").alias("n_removed"),
        col("removed").alias("removed_lines"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(0, 5)
    model = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = materialise(
        documents.select(
            "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
        )
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, and the first word's slot."""
    documents = read_corpus_table(spark, data_dir)
    mix = plan_source_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    return mix.taken().select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
        "first_slot",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return a manifest of the packed corpus: each document piece with its checksum, sequence, step and device."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir),
        tokenizer_path or default_tokenizer(),
        END_OF_DOCUMENT,
    )
    manifest = pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
    )
    return balance_steps(manifest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and whether the document is kept."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), NearDedupSettings(shingle_words=2)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` matching documents for each ``benchmark`` item, to detect benchmark contamination."""
    return search_documents(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        k,
    )
