"""Test helpers for writing small tables and comparing results with each other or with reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from trackdelta.schemas import ACCOUNTS, FETCH_RUNS, RESPONSES, STORE_TABLES, TableSpec
from trackdelta.sources.tables import Tables

ORDERS = TableSpec(
    "orders",
    dict(o_orderkey="bigint", o_custkey="bigint", o_orderdate="date"),
    key=("o_orderkey",),
)
LINEITEM = TableSpec("lineitem", dict(l_orderkey="bigint", l_partkey="bigint"), key=())
ALL_TABLES = (ACCOUNTS, FETCH_RUNS, RESPONSES, *STORE_TABLES, ORDERS, LINEITEM)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable broadcast joins and partition coalescing so small inputs are shuffled and partitioned like large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the AQE skew join thresholds so a key with a few thousand rows counts as skewed.
SKEW_JOIN_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "40",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def before_each_write(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on each DataFrame written inside the context, just before the write.

    A job does its main work in its writes, so those are the query plans worth inspecting.
    """

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **kwargs):
            inspect(writer._df)
            return write(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


def iter_plan_nodes(plan) -> Iterator:
    """Yield the operators of a physical plan, including those inside AQE query stages."""
    class_name = plan.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec" or class_name.endswith("QueryStageExec"):
        yield from iter_plan_nodes(
            plan.executedPlan()
            if class_name == "AdaptiveSparkPlanExec"
            else plan.plan()
        )
        return
    yield plan
    for child_index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(child_index))


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each shuffle exchange in an executed plan."""
    exchanges = (
        node for node in iter_plan_nodes(plan) if node.nodeName() == "Exchange"
    )
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    ]


@contextmanager
def shuffles_of_writes() -> Iterator[list[int]]:
    """Collect :func:`get_shuffle_row_counts` for every DataFrame written inside the context.

    Each DataFrame is executed once before its write to populate the metrics.
    """
    counts = []

    def record_shuffle_counts(df: DataFrame) -> None:
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
        counts.extend(get_shuffle_row_counts(execution.executedPlan()))

    with before_each_write(record_shuffle_counts):
        yield counts


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(dict(column.split() for column in ddl.split(",")), rows)
    )


def write_tables(
    output_dir: Path,
    tables: Mapping[TableSpec, Iterable[tuple]],
    row_group_size: int | None = None,
) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        table = _to_arrow_table(spec.columns, tables.get(spec, []))
        pq.write_table(table, output_dir / f"{spec.name}.parquet", row_group_size)
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def derive_tables(output_dir: Path, data_dir: str, **queries: str) -> str:
    """Copy the tables in ``data_dir`` to ``output_dir``, replacing each one named in ``queries`` with its SQL result."""
    output_dir.mkdir(parents=True)
    for spec in ALL_TABLES:
        table = run_sql(data_dir, queries.get(spec.name, f"FROM {spec.name}"))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_value, value))
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [_normalise_value(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same schema (column names, order and types) and rows as the result of ``sql``."""
    expected = run_sql(data_dir, sql)

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema}\n{expected.schema}"
    assert_same_rows(actual, expected)


def assert_same_tables(
    actual: Tables, expected: Tables, specs: Iterable[TableSpec] = STORE_TABLES
) -> None:
    """Assert that each table in ``specs`` has the same rows on both sides, ignoring ``logged_at``."""
    for spec in specs:
        assert_same_rows(
            actual.read(spec).drop("logged_at"), expected.read(spec).drop("logged_at")
        )
