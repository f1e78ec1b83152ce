"""Exact deduplication as a stateful streaming query, using only DataFrame operations.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and row) of the first
document with that digest, but not the text. When another document has the same digest, both texts are fetched by
locator and compared byte for byte, so a hash collision can never drop a document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    isnull,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from trackdelta.llm.corpus import WHITE_SPACE, text_or_empty
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.sources import files
from trackdelta.sources.scratch import (
    materialise,
    materialise_with_metrics,
    temporary_tables,
)

BATCH_BYTES = 256 << 30

# Files are selected by a hash of their path, so a scan filter lists at most this many values for any number of files.
FILE_SLOTS = 1 << 14

_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state partition preallocates megabytes of disk, even when nearly empty.
    "rocksdb.allowFAllocate": "false",
}
_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = "doc_id bigint, locator struct<file: string, row: bigint>, digest binary, is_new boolean, colliding binary"


def normalised_bytes() -> Column:
    """Return the text as UTF-8 with whitespace runs collapsed to one space. Single spaces, the usual case, are skipped."""
    return regexp_replace(
        text_or_empty(), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    ).cast("binary")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _file_slot(file_path: Column) -> Column:
    return pmod(xxhash64(file_path), lit(FILE_SLOTS))


class ExactDeduplicator:
    """Deduplicates the Parquet files that arrive in ``source``, a directory or a single file, and stores its state in
    ``state_dir``. It can be stopped and restarted at any time; source files must not change after they arrive.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space, with null treated as
    empty. Texts are compared in full regardless of length. Only ``doc_id`` and ``text`` are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._checkpoint = f"{state_dir}/checkpoint"
        self._ledger = f"{state_dir}/ledger"
        self._finished = f"{self._ledger}/_finished"
        self._digest = digest

    def start(
        self, every: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start ingesting new files in micro-batches of ``batch_bytes``.

        The query stops after the currently available files, or runs indefinitely if ``every`` sets a trigger interval.
        """
        if files.exists(self._spark, self._ledger) and not files.exists(
            self._spark, self._checkpoint
        ):
            raise FileNotFoundError(
                f"the state that belongs to {self._ledger} is lost; start in a new folder"
            )
        # Use a separate session so that the state store settings do not affect the caller's other streams.
        session = self._spark.newSession()
        for name, value in self._spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        for name, value in _STATE_SETTINGS.items():
            session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = re.sub("([^/]+)$", r"{\1}", self._source)
        stream_df = (
            session.readStream.schema(_DOCUMENTS_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )
        return (
            self._state(self._located(stream_df))
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def ledger(self) -> DataFrame:
        """Return every row ingested so far: ``doc_id``, ``locator``, ``digest`` and ``is_new`` (first with its digest).

        ``colliding`` holds the normalised text if it differs from the first text with that digest, and is otherwise null.
        """
        batch_dirs = files.list_names(self._spark, self._finished)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *(f"{self._ledger}/{name}" for name in batch_dirs)
        )

    def verdicts(self) -> DataFrame:
        """Return the ledger rows with their duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

        Each group keeps its smallest id, regardless of arrival order. Null ids sort last and ties are broken by
        locator, so exactly one row is kept per text. An empty source yields no rows.
        """
        ledger_df = self.ledger().withColumns(
            {
                "content": struct("digest", "colliding"),
                "claim": struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator"),
            }
        )
        groups = ledger_df.groupBy("content").agg(
            F.min("claim").alias("keeper"), count("*").alias("group_size")
        )
        return lookup_join(ledger_df, groups, "content").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("claim") == col("keeper")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        source = self._spark.read.parquet(self._source)
        documents = source.select(self._locator(source), struct("*").alias("columns"))
        return lookup_join(
            documents,
            self.verdicts().filter("kept").select("locator"),
            "locator",
            "semi",
        ).select("columns.*")

    @staticmethod
    def _locator(df: DataFrame) -> Column:
        metadata = df.metadataColumn("_metadata")
        return struct(
            metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
        ).alias("locator")

    def _located(self, df: DataFrame) -> DataFrame:
        return df.select("doc_id", self._locator(df), "text")

    def _state(self, documents: DataFrame) -> DataFrame:
        """Build the keyed state: each digest's ``first`` row and number of ``copies``.

        Using an aggregation combines duplicates before the shuffle. Each file also gets an entry, so a micro-batch's
        updates identify the files it read.
        """
        digest_key = struct(
            self._digest(normalised_bytes()).alias("digest"), lit(None).alias("file")
        )
        file_key = struct(lit(None).alias("digest"), col("locator.file").alias("file"))
        # This is the micro-batch timestamp, so the first row that later matches are compared with never changes.
        arrival = struct(current_timestamp().alias("arrived"), "doc_id", "locator")
        keyed_df = documents.select(
            inline(array(digest_key, file_key)), arrival.alias("arrival")
        )
        return keyed_df.groupBy("digest", "file").agg(
            F.min("arrival").alias("first"), count("*").alias("copies")
        )

    def _read_files(self, paths: DataFrame) -> DataFrame:
        """Read rows and their locators from each ``file`` in ``paths``. Only files in the same hash slots are opened."""
        source = paths.sparkSession.read.schema(_DOCUMENTS_SCHEMA).parquet(self._source)
        slots = [
            slot
            for (slot,) in paths.select(_file_slot(col("file"))).distinct().collect()
        ]
        return self._located(
            source.filter(
                _file_slot(source.metadataColumn("_metadata")["file_path"]).isin(slots)
            )
        )

    def _record(self, updates: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger idempotently. Its rows become visible once it is marked as finished."""
        spark = updates.sparkSession
        batch_dir = f"{batch_id}-{uuid4().hex}"
        if any(
            name.startswith(f"{batch_id}-")
            for name in files.list_names(spark, self._finished)
        ):
            # Spark commits the state only when the updates are consumed.
            updates.write.format("noop").mode("append").save()
            return
        with temporary_tables(spark):
            updates = materialise(updates)
            state_entries = updates.filter("file IS NULL").select(
                "digest", "first.locator", "copies"
            )
            new_files = updates.select("file").dropna()
            batch_df = self._read_files(new_files).select(
                "doc_id", "locator", "locator.file"
            )
            batch_df = lookup_join(batch_df, new_files, "file", "semi").drop("file")
            batch_df = lookup_join(
                batch_df, state_entries.drop("copies"), "locator", "left"
            )
            batch_df, metrics = materialise_with_metrics(
                batch_df, hits=count_if(isnull("digest"))
            )
            ledger_df = batch_df.filter("digest IS NOT NULL").withColumn(
                "is_new", lit(True)
            )
            if metrics["hits"]:
                ledger_df = union_by_name(
                    [
                        ledger_df,
                        self._checked(
                            batch_df.filter("digest IS NULL"),
                            state_entries.filter("copies > 1"),
                        ),
                    ]
                )
            ledger_df.write.parquet(f"{self._ledger}/{batch_dir}")
        files.make_folder(spark, f"{self._finished}/{batch_dir}")

    def _checked(self, hits: DataFrame, state_entries: DataFrame) -> DataFrame:
        """Return ledger rows for ``hits``, detecting hash collisions by comparing each with its digest's first text."""
        locators = union_by_name(
            df.select("locator", lit(df is state_entries).alias("is_new"))
            for df in (hits, state_entries)
        )
        documents = lookup_join(
            self._read_files(locators.select("locator.file")), locators, "locator"
        )
        contents = documents.select(
            "doc_id", "locator", "is_new", normalised_bytes().alias("content")
        )
        contents = materialise(
            contents.withColumn("digest", self._digest(col("content")))
        )
        originals = contents.filter("is_new").select(
            "digest", col("content").alias("original")
        )
        original = coalesce(
            "original",
            raise_error("a source file was changed or removed after it landed"),
        )
        return lookup_join(
            contents.filter("NOT is_new"), originals, "digest", "left"
        ).select(
            "doc_id",
            "locator",
            "digest",
            "is_new",
            when(col("content") != original, col("content")).alias("colliding"),
        )
