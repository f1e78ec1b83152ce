"""A common interface for reading the monitor's tables from a plain directory, a store or a published copy."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType

from trackdelta.functions.dates import DateRange
from trackdelta.operators.constraints import conform_to_schema
from trackdelta.operators.joins import union_by_name
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    PLAYLIST_CATALOG,
    SNAPSHOTS,
    TableSpec,
    with_account_and_date,
)
from trackdelta.sources import files
from trackdelta.sources.partitions import Buckets, Dates, account_bucket
from trackdelta.sources.published import PublishedTables
from trackdelta.sources.store import Store

# Read options per plain-directory format, in order of preference. Malformed records must fail rather than become nulls.
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


def _schema_with_defaults(spec: TableSpec) -> StructType:
    """Return the declared schema with metadata that makes Spark read a missing column as its default instead of null."""
    schema = StructType.fromDDL(spec.ddl)
    for name, default in spec.defaults.items():
        schema[name].metadata = {
            "EXISTS_DEFAULT": f"CAST('{default}' AS {spec.columns[name]})"
        }
    return schema


class Folder:
    """Tables stored as ``<root>/<name>.parquet`` or ``<root>/<name>.json`` (JSON Lines).

    Each table is a single file or a directory of files, and is read with its declared schema.
    """

    n_buckets = 1

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str, file_format: str = "parquet") -> str:
        return f"{self.root}/{name}.{file_format}"

    def has(self, spec: TableSpec) -> bool:
        return self._format_of(spec) is not None

    def read(
        self,
        spec: TableSpec,
        dates: Dates | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read the table, filtered by ``dates`` if it has a date column (snapshots do not). ``buckets`` is ignored."""
        if not (file_format := self._format_of(spec)):
            raise LookupError(f"the folder {self.root} has no table {spec.name}")
        reader = self.spark.read.schema(
            _schema_with_defaults(spec) if spec.defaults else spec.ddl
        )
        df = reader.load(
            self.path(spec.name, file_format), file_format, **_READ_OPTIONS[file_format]
        )
        if dates is not None and spec.dated_by in spec.columns:
            return df.filter(col(spec.dated_by).isin(list(dates)))
        return df

    def _format_of(self, spec: TableSpec) -> str | None:
        return next(
            (
                fmt
                for fmt in _READ_OPTIONS
                if files.exists(self.spark, self.path(spec.name, fmt))
            ),
            None,
        )


class AccountScopedTables:
    """Tables filtered to one account. Its bucket prunes partitions, and its ID prunes row groups, which are sorted by it."""

    def __init__(self, tables: Folder | Store | PublishedTables, account_id: int):
        self.spark = tables.spark
        self.account = self.spark.sql(
            "SELECT bigint(col1) AS account_id FROM VALUES (?)", args=[account_id]
        )
        self._tables = tables
        self._is_own = col("account_id") == account_id
        self._buckets = list(self.account.select(account_bucket()).first())

    def has(self, spec: TableSpec) -> bool:
        return self._tables.has(spec)

    def read(self, spec: TableSpec, dates: Dates | None = None) -> DataFrame:
        """Read the account's rows. Snapshots in a plain directory have no ``account_id`` and are returned unfiltered."""
        if spec in SNAPSHOTS:
            df = read_snapshot_with_account(self._tables, spec, dates, self._buckets)
        else:
            df = self._tables.read(spec, dates, self._buckets)
        return (
            df.filter(self._is_own).select(*spec.columns)
            if "account_id" in df.columns
            else df
        )


Tables = Folder | Store | PublishedTables | AccountScopedTables


class Snapshots(NamedTuple):
    """The three snapshot tables, each keyed by ``capture_id``."""

    playlists: DataFrame
    songs: DataFrame
    memberships: DataFrame


def open_tables(spark: SparkSession, root: str) -> Tables:
    """Open ``root`` as a store or published copy if it is one, otherwise as a plain directory."""
    return next(
        (
            reader_cls
            for reader_cls in (Store, PublishedTables)
            if reader_cls.found_at(spark, root)
        ),
        Folder,
    )(spark, root)


def read_tables(spark: SparkSession, root: str, *specs: TableSpec) -> list[DataFrame]:
    tables = open_tables(spark, root)
    return [tables.read(spec) for spec in specs]


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return open_tables(spark, root).read(spec)


def read_date_range(tables: Tables, spec: TableSpec, dates: DateRange) -> DataFrame:
    """Read a log table's rows within a date range. For a store, other partitions are pruned before file listing."""
    partition_dates = (
        [day for day in tables.dates(spec) if day in dates]
        if isinstance(tables, Store)
        else None
    )
    return dates.select(tables.read(spec, partition_dates), spec.dated_by)


def read_snapshots(tables: Tables, dates: Dates | None = None) -> Snapshots:
    return Snapshots(*(tables.read(spec, dates) for spec in SNAPSHOTS))


def read_snapshot_with_account(
    tables: Tables,
    spec: TableSpec,
    dates: Dates | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Read a snapshot table with ``account_id`` where it is stored, which saves a shuffle when comparing snapshots."""
    return tables.read(
        spec if isinstance(tables, Folder) else with_account_and_date(spec),
        dates,
        buckets,
    )


def read_accounts(tables: Tables) -> DataFrame:
    """Read the accounts table. If it does not exist yet, return the accounts that have data, without time zones."""
    if tables.has(ACCOUNTS):
        return tables.read(ACCOUNTS)
    account_ids_df = union_by_name(
        tables.read(spec).select("account_id") for spec in (CAPTURES, PLAYLIST_CATALOG)
    )
    return conform_to_schema(account_ids_df.distinct(), ACCOUNTS)


def create_views(tables: Tables, specs: Iterable[TableSpec]) -> None:
    """Register each existing table as a Spark SQL temporary view of the same name."""
    for spec in specs:
        if tables.has(spec):
            tables.read(spec).createOrReplaceTempView(spec.name)


def collect_distinct_dates(df: DataFrame, *columns: str) -> set[date]:
    """Collect the distinct dates in ``columns`` for partition pruning. Dates have low cardinality, so this is safe."""
    dates_df = df.select(explode(array(*columns)).alias("day")).dropna().distinct()
    return {row.day for row in dates_df.collect()}
