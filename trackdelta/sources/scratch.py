"""Scratch tables in the shared checkpoint directory, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackdelta.session import parallel_map, is_local
from trackdelta.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackdelta-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialise(
    rows: DataFrame, compression: str | None = None, dictionary: bool = True
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics for choosing a
    join strategy. High-cardinality values, such as hashes, are written faster with ``dictionary`` encoding disabled.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    writer = (
        rows.write
        if dictionary
        else rows.write.option("parquet.enable.dictionary", False)
    )
    writer.parquet(path, compression=compression)
    if (tracked_paths := _temporary_tables.get()) is not None:
        tracked_paths.append(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _folders[materialised_df] = path
    return materialised_df


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialise`; call this once nothing reads them. Other DataFrames are ignored."""
    for df in dfs:
        if path := _folders.pop(df, None):
            _delete_scratch_table(df.sparkSession, path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    return parallel_map(dfs[0].sparkSession, dfs, materialise)


def materialise_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialised_df, observation.get


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialise` created inside the block."""
    tracked_paths: list[str] = []
    token = _temporary_tables.set(tracked_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for path in tracked_paths:
            _delete_scratch_table(spark, path)


def materialise_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with temporary_tables(spark):
        return outer_context.run(materialise, build_df())
