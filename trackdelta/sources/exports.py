"""Export results to dedicated directories for downstream tools. Existing data is never deleted."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from trackdelta.functions.dates import DateRange
from trackdelta.sources import files

_DATE_COLUMN = "change_date"
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "ignoreNullFields": False},
}


def export_parquet(df: DataFrame, output_dir: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory, optionally partitioned by the column ``by``, and read it back."""
    (df.hint("rebalance", by) if by else df).write.parquet(output_dir, partitionBy=by)
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_dir).select(*df.columns)
    )


def overwrite_date_partitions(
    df: DataFrame,
    output_dir: str,
    dates: DateRange,
    file_format: str = "parquet",
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the partitions of ``output_dir`` for ``dates`` with ``df``, and read the whole directory back.

    The directory may already exist. Partitions outside the range are untouched, and a date in the range with no rows in
    ``df`` ends up empty. Replaced partitions are moved to ``_replaced``. ``file_format`` is ``parquet`` or ``json``
    (UTF-8 JSON Lines with explicit nulls). Rebalancing produces fewer, evenly sized files; it can be skipped if ``df``
    is already range-partitioned by date.
    """
    spark = df.sparkSession
    work_dir = f"{output_dir}/{files.REPLACED_DIR}/{uuid4().hex}"

    def list_partitions_in_range(base_path: str) -> list[str]:
        days = (
            name.partition("=")[2]
            for name in files.list_names(spark, base_path)
            if name.startswith(f"{_DATE_COLUMN}=")
        )
        return [
            f"/{_DATE_COLUMN}={day}" for day in days if date.fromisoformat(day) in dates
        ]

    is_new = not files.exists(spark, output_dir)
    writer = (
        df.hint("rebalance", _DATE_COLUMN) if rebalance else df
    ).write.partitionBy(_DATE_COLUMN)
    writer.save(
        output_dir if is_new else f"{work_dir}/new",
        file_format,
        **_WRITE_OPTIONS[file_format],
    )
    if not is_new:
        files.swap_subfolders(
            spark,
            output_dir,
            work_dir,
            list_partitions_in_range(output_dir),
            list_partitions_in_range(f"{work_dir}/new"),
        )
    return (
        spark.read.schema(df.schema).load(output_dir, file_format).select(*df.columns)
    )


def read_date_partitions(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read the Parquet output of :func:`overwrite_date_partitions`. The result is empty if ``path`` does not exist."""
    return spark.read.schema(ddl).parquet(*[path] * files.exists(spark, path))


def export_files(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` from the executors to its ``path`` under the new directory ``output_dir``.

    Spark's writers generate their own file names, so this uses Arrow's file system API, which supports mounted
    directories, HDFS and the common object stores. Task retries are idempotent: they rewrite the same files.
    """
    spark = df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    files.make_folder(spark, output_dir)
    output_uri = re.sub(
        "^s3[an]:", "s3:", quote(files.qualify_path(spark, output_dir), safe="/:@")
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(output_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                fs.create_dir(f"{root}/{path}".rpartition("/")[0])
                with fs.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    df.select("path", "content").mapInArrow(write_batches, "path string").write.format(
        "noop"
    ).mode("append").save()
