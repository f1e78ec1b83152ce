"""From raw documents to packed training sequences: filter, deduplicate lines and documents, mix, pack.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
of the input tables. All stages but the last preserve the input columns, whatever their names. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from trackdelta.llm.corpus import (
    WHITE_SPACE,
    limit_arrow_batch_size,
    read_corpus_table,
    checkpoint_and_cleanup,
)
from trackdelta.llm.line_dedup import remove_repeated_lines
from trackdelta.llm.mixing import assign_cyclic_weights, plan_source_mix, apply_mix
from trackdelta.llm.near_dedup import drop_near_duplicates
from trackdelta.llm.ordered_packing import pack_in_order
from trackdelta.llm.quality import filter_by_quality, train_quality_model
from trackdelta.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    default_tokenizer,
)
from trackdelta.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents labeled in ``labels``, and drop the documents it rejects.

    Null and empty texts give no evidence of low quality, so they are kept. Duplicate rows are kept or dropped together.
    """
    limit_arrow_batch_size(spark)
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update ``n_chars`` for shortened texts.

    Texts that were already null or blank are unchanged. Rows with the same id and text count as one document and are
    all kept.
    """
    has_removed_lines = size("removed") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(has_removed_lines, n_chars).otherwise(col("original.n_chars")),
        )
    cleaned_df = remove_repeated_lines(docs).filter(
        ~has_removed_lines | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (similarity of at least 0.8 on five-word shingles).

    The document with the smallest id is kept, nulls last. Null and blank texts never match other documents and are
    kept. Rows with the same id and text are deduplicated to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and interleave the sources.

    Rows are returned in mix order. A null source is treated as a source of its own. Null and blank texts have no words
    and are dropped.
    """
    return apply_mix(
        docs, plan_source_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into chunks of token ids, and assign each to a sequence, a training step and a device.

    Steps follow the input row order. Every row is packed under its own ``position``. A null text yields only the
    end-of-document token.
    """
    limit_arrow_batch_size(spark)
    return pack_in_order(docs, default_tokenizer(), END_OF_DOCUMENT)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in shared scratch space.

    Once a checkpoint is written, the stage's intermediate tables and the previous checkpoint are deleted.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
