"""Conform DataFrames to a declared schema and validate them against its constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from trackdelta.operators.joins import lookup_join
from trackdelta.schemas import TableSpec


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns. Missing columns get their default; explicit nulls are preserved."""
    input_columns = set(df.columns)
    return df.select(
        [
            (col(name) if name in input_columns else lit(spec.defaults.get(name)))
            .cast(sql_type)
            .alias(name)
            for name, sql_type in spec.columns.items()
        ]
    )


def _find_rule_violations(
    df: DataFrame, columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return each row's ``columns`` once per violated ``rule``. Most rows are valid, so they are filtered out first."""
    violated_rules = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return df.filter(reduce(or_, rules.values())).select(
        *columns, explode(violated_rules).alias("rule")
    )


def find_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key and ``rule`` for each null value in a required column."""
    return _find_rule_violations(
        df, spec.key, {f"null_{name}": col(name).isNull() for name in spec.required}
    )


def find_violations(
    spec: TableSpec, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row per key of ``spec`` and violated ``rule``, with the row count for that key."""
    null_checks = [
        bool_or(col(name).isNull()).alias(f"null_{name}") for name in spec.required
    ]
    key_stats = (
        tables[spec].groupBy(*spec.key).agg(count("*").alias("n_rows"), *null_checks)
    )
    rules = {"duplicate_key": col("n_rows") > 1} | {
        f"null_{name}": col(f"null_{name}") for name in spec.required
    }
    for rule, target in spec.references.items():
        target_keys = (
            tables[target]
            .select(*target.key)
            .distinct()
            .withColumn(f"_{target.name}", lit(True))
        )
        key_stats = lookup_join(key_stats, target_keys, target.key, "left")
        rules[rule] = col(f"_{target.name}").isNull()
    return _find_rule_violations(key_stats, [*spec.key, "n_rows"], rules)
