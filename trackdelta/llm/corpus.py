"""Spark helpers shared by the operators: reading corpus tables, document keys and checkpointing between steps."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from string import ascii_lowercase, ascii_uppercase

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    struct,
    translate,
    xxhash64,
)

from trackdelta.sources.scratch import (
    materialise,
    materialise_with_cleanup,
    materialise_with_metrics,
)

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"

_LISTENER_WAIT_MS = 5000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a document join key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so that Spark deletes unused shuffle files.

    Spark deletes them only once their plan has been garbage collected, which can take half an hour. Collecting now
    limits a multi-step job's disk usage to that of its largest step rather than the sum of all steps.
    """
    # Listeners keep a reference to a plan until they have processed its end event.
    with suppress(Py4JError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(_LISTENER_WAIT_MS)
    spark._jvm.System.gc()
    _trim_native_memory(spark)


def _trim_native_memory(spark: SparkSession) -> None:
    """Ask the JVM to return freed native memory to the operating system, if supported.

    Compiling the plans of many steps leaves hundreds of megabytes behind, which count against a container's limit.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JError):
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke = next(method for method in methods if method.getName() == "invoke")
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


def checkpoint_step(df: DataFrame, dictionary: bool = True) -> DataFrame:
    """Checkpoint a shuffle-heavy step: write ``df`` to shared scratch storage and clean up the shuffle files."""
    table = materialise(df, dictionary=dictionary)
    _cleanup_shuffle_files(df.sparkSession)
    return table


def checkpoint_step_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint_step`, but also return the row ``count`` and any aggregates given in ``metrics``."""
    result = materialise_with_metrics(df, count=count("*"), **metrics)
    _cleanup_shuffle_files(df.sparkSession)
    return result


def checkpoint_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``build_fn`` like :func:`checkpoint_step`, and drop its intermediate tables."""
    table = materialise_with_cleanup(spark, build_fn)
    _cleanup_shuffle_files(spark)
    return table


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in memory that workers and allocators are slow to release.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
