"""Read and write Parquet directories as Spark bucketed tables, so joins on the bucket key avoid a shuffle.

Spark stores bucketing metadata in its catalog. Each call registers the directories as an external table under a unique
temporary name, so no persistent metastore is needed and dropping the table does not delete any files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackdelta.schemas import TableSpec
from trackdelta.sources import files


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"trackdelta_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    partition_cols: Sequence[str],
    key_buckets: int,
) -> None:
    """Write a bucketed table to a new directory. In each partition, a task writes one file per bucket it has rows for."""
    spark = df.sparkSession
    writer = (
        df.write.option("compression", files.COMPRESSION)
        .bucketBy(key_buckets, *spec.key)
        .sortBy(*spec.key)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            partitionBy=partition_cols or None,
            path=files.qualify_path(spark, path),
        )


def read(
    spark: SparkSession,
    spec: TableSpec,
    base_path: str,
    partition_dirs: Sequence[str],
    key_buckets: int,
) -> DataFrame:
    """Read the table's declared columns from the given leaf partition directories under ``base_path``."""
    path_glob = f"{files.qualify_path(spark, base_path)}/{{{','.join(partition_dirs)}}}".replace(
        "\\", "\\\\"
    ).replace(
        "'", "\\'"
    )
    key_cols = ", ".join(spec.key)
    bucket_clause = (
        f"CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {key_buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({spec.ddl}) USING parquet {bucket_clause} LOCATION '{path_glob}'"
        )
        return spark.table(table_name)
