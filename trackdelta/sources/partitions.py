"""Table partition layout: by date and, when there are many accounts, by account bucket."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from trackdelta.operators.constraints import conform_to_schema
from trackdelta.schemas import TableSpec
from trackdelta.sources import bucketing, files

# A ``None`` element selects the rows with a null date.
Dates = Collection[date | None]
Buckets = Collection[int]

# Number of account hash buckets. A table may use a divisor of this, in which case several buckets share a partition.
MAX_BUCKETS = 64

_BUCKET_COLUMN = "account_bucket"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partition(NamedTuple):
    day: date | None
    bucket: int | None
    """``None`` if the partition contains all accounts."""

    @classmethod
    def of(cls, spec: TableSpec, partition_dir: str) -> Partition:
        values = dict(
            segment.split("=") for segment in partition_dir.split("/") if segment
        )
        day = values.get(spec.dated_by, _NULL_DATE_PARTITION)
        bucket = values.get(_BUCKET_COLUMN)
        return cls(
            None if day == _NULL_DATE_PARTITION else date.fromisoformat(day),
            None if bucket is None else int(bucket),
        )


def account_bucket(n_buckets: int = MAX_BUCKETS) -> Column:
    return pmod(xxhash64("account_id"), lit(n_buckets)).cast("int")


def chosen(
    spec: TableSpec,
    partition_dirs: Iterable[str],
    n_buckets: int,
    dates: Dates | None,
    buckets: Buckets | None,
) -> list[str]:
    """Return the partition directories matching ``dates`` and account ``buckets``. Passing ``None`` disables a filter."""
    selected_buckets = {
        None,
        *(
            range(n_buckets)
            if buckets is None
            else (bucket % n_buckets for bucket in buckets)
        ),
    }
    partitions = ((path, Partition.of(spec, path)) for path in partition_dirs)
    return [
        path
        for path, (day, bucket) in partitions
        if (dates is None or day in dates) and bucket in selected_buckets
    ]


def _partition_columns(spec: TableSpec, n_buckets: int) -> list[str]:
    return [
        name
        for name in (spec.dated_by, spec.bucketed and n_buckets > 1 and _BUCKET_COLUMN)
        if name
    ]


def _storage_spec(spec: TableSpec) -> TableSpec:
    spec = spec.plus(account_id="bigint") if spec.bucketed else spec
    return spec.plus(**{spec.dated_by: "date"}) if spec.dated_by else spec


def listed(
    spark: SparkSession, spec: TableSpec, base_path: str, n_buckets: int
) -> list[str]:
    """List the leaf partition directories under ``base_path``, as relative paths with a leading slash."""
    partition_dirs = [""]
    for column in _partition_columns(spec, n_buckets):
        entries = (
            (parent, name)
            for parent in partition_dirs
            for name in files.list_names(spark, base_path + parent)
        )
        partition_dirs = [
            f"{parent}/{name}"
            for parent, name in entries
            if name.startswith(f"{column}=")
        ]
    return partition_dirs


def write(
    df: DataFrame,
    spec: TableSpec,
    base_path: str,
    n_buckets: int,
    rebalance: bool,
    key_buckets: int | None = None,
) -> None:
    """Write ``df`` to the new directory ``base_path``, as a Spark bucketed table if ``key_buckets`` is set.

    Rebalancing writes a small partition as one file and splits a large one across tasks; sorting by key improves
    compression. The shuffle can be skipped when each task already holds many rows for only a few partitions.
    """
    df = conform_to_schema(df, _storage_spec(spec))
    partition_cols = _partition_columns(spec, n_buckets)
    if _BUCKET_COLUMN in partition_cols:
        df = df.withColumn(_BUCKET_COLUMN, account_bucket(n_buckets))
    if key_buckets:
        df = df.repartition(key_buckets, *spec.key) if rebalance else df
        bucketing.write(df, spec, base_path, partition_cols, key_buckets)
        return
    if partition_cols:
        df = (
            df.hint("rebalance", *partition_cols) if rebalance else df
        ).sortWithinPartitions(*partition_cols, *spec.key)
    df.write.parquet(
        base_path, partitionBy=partition_cols or None, compression=files.COMPRESSION
    )


def read(
    spark: SparkSession, spec: TableSpec, base_path: str, paths: list[str]
) -> DataFrame:
    """Read the table's declared columns from the given partition directories under ``base_path``."""
    if not paths:
        return conform_to_schema(spark.range(0).filter("false"), spec)
    return (
        spark.read.schema(_storage_spec(spec).ddl)
        .option("basePath", base_path)
        .parquet(*paths)
        .selectExpr(*spec.columns)
    )


def scan(
    spark: SparkSession,
    spec: TableSpec,
    base_path: str,
    n_buckets: int,
    dates: Dates | None,
    buckets: Buckets | None,
) -> DataFrame:
    """Read the table's declared columns from ``base_path``, with date and bucket filters for partition pruning."""
    partition_cols = _partition_columns(spec, n_buckets)
    read_spec = (
        _storage_spec(spec).plus(**{_BUCKET_COLUMN: "int"})
        if _BUCKET_COLUMN in partition_cols
        else _storage_spec(spec)
    )
    df = spark.read.schema(read_spec.ddl).parquet(base_path)
    if dates is not None and spec.dated_by:
        date_col = col(spec.dated_by)
        df = df.filter(
            date_col.isin(sorted(set(dates) - {None}))
            | (date_col.isNull() & lit(None in dates))
        )
    if buckets is not None and _BUCKET_COLUMN in partition_cols:
        df = df.filter(
            col(_BUCKET_COLUMN).isin(sorted({bucket % n_buckets for bucket in buckets}))
        )
    return df.select(*spec.columns)
