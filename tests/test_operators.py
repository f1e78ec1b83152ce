from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when, xxhash64

from tests.support import (
    LARGE_DATA_CONF,
    SKEW_JOIN_CONF,
    assert_same_rows,
    configured,
    create_df,
    iter_plan_nodes,
    get_physical_plan,
    collect_rows,
)
from trackdelta.operators.constraints import conform_to_schema
from trackdelta.operators.diff import compute_daily_diffs, diff
from trackdelta.operators.joins import lookup_join, tiled_join
from trackdelta.operators.merge import insert_missing, latest_by_key, update_matched
from trackdelta.operators.ranking import add_running_total, top_k
from trackdelta.schemas import PLAYLIST_LOG

version_strategy = st.dictionaries(
    st.integers(-4, 4), st.sampled_from([None, "", "a", "A", "a "])
)


@settings(max_examples=15, deadline=None, database=None)
@given(old=version_strategy, new=version_strategy)
def test_applying_diff_to_old_version_yields_new_version(spark, old, new):
    dfs = (
        create_df(spark, "id bigint, name string", list(version.items()) * 2)
        for version in (old, new)
    )
    patched = dict(old)
    for key, change_type, old_name, new_name in collect_rows(
        diff(*dfs, ["id"], ["name"])
    ):
        assert (change_type == "ADD") == (key not in old) and old_name == old.get(key)
        assert change_type != "CHG" or old_name != new_name
        if change_type == "DEL":
            del patched[key]
        else:
            patched[key] = new_name
    assert patched == new


def test_daily_diffs_handle_gaps_and_month_and_year_boundaries(spark):
    rng = Random(0)
    offsets = [0, 1, 2, 3, 31, 32, 33, 61, 62, 63, 200, 367, 398]
    days = [date(2023, 12, 30) + timedelta(offset) for offset in offsets]
    history = [
        {
            key: rng.choice([None, "a", "a", "b"])
            for key in range(12)
            if rng.random() < 0.8
        }
        for _ in days
    ]
    comparison_rows = [
        (version - is_old, day, not is_old)
        for version, day in enumerate(days)
        for is_old in (False, True)
    ]
    rows = [
        (version, key, name)
        for version, snapshot in enumerate(history)
        for key, name in snapshot.items()
    ]
    expected = [
        (
            key,
            day,
            "ADD" if key not in old else "DEL" if key not in new else "CHG",
            old.get(key),
            new.get(key),
        )
        for day, old, new in zip(days, [{}, *history], history)
        for key in {key for key, _ in old.items() ^ new.items()}
    ]
    versioned = create_df(spark, "version int, id bigint, name string", rows * 2)
    comparisons = create_df(
        spark, "version int, change_date date, is_new boolean", comparison_rows
    )
    assert_same_rows(
        compute_daily_diffs(versioned, comparisons, "version", ["id"], ["name"]),
        expected,
    )


def test_lookup_join_enables_skew_handling_where_plain_join_does_not(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    key_counts = df.groupBy("key").count()

    def get_final_plan(joined):
        summary = joined.groupBy("key").agg(F.max("payload"), F.max("count"))
        summary.collect()
        return get_physical_plan(summary)

    with configured(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(df.join(key_counts, "key"))
        assert "skew=true" in get_final_plan(lookup_join(df, key_counts, "key"))
        chained = lookup_join(
            lookup_join(df, spark.range(-5, 0).toDF("key"), "key", "anti"),
            key_counts,
            "key",
        )
        assert get_final_plan(chained).count("skew=true") == 2


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), create_df(spark, "id int", [(0,)]), "id")


def test_tiled_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    unmatched = [(-1, a) for a in range(30)]
    left = create_df(
        spark,
        "key bigint, a bigint",
        [(max(a - 100, 0), a) for a in range(110)] + unmatched,
    )
    right = create_df(
        spark,
        "key bigint, b bigint",
        [(max(b - 80, 0), b) for b in range(85)] + [(None, 1)],
    )
    with configured(spark, LARGE_DATA_CONF):
        tiled = tiled_join(left, right, "key", tile_rows=10)
        assert_same_rows(tiled, left.join(right, "key"))
        partition_sizes = [
            count
            for _, count in collect_rows(tiled.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_tiled_join_defers_wide_columns_until_last_shuffle_of_each_side(spark):
    left, right = (
        spark.range(30).selectExpr("id div 20 AS key", f"id AS {name}") for name in "ab"
    )
    widen = (
        lambda df: df.withColumn("a_text", expr("repeat('a', a)")),
        lambda df: df.withColumn("b_text", expr("repeat('b', b)")),
    )
    with configured(spark, LARGE_DATA_CONF):
        tiled = tiled_join(left, right, "key", tile_rows=10, widen=widen)
        assert_same_rows(tiled, widen[0](left).join(widen[1](right), "key"))
        nodes = iter_plan_nodes(tiled._jdf.queryExecution().executedPlan())
        shuffle_schemas = [
            node.schema().toDDL() for node in nodes if node.nodeName() == "Exchange"
        ]
    assert sum("_text" in schema for schema in shuffle_schemas) == 2


def test_running_total_handles_group_spanning_range_partitions(spark):
    rng = Random(0)
    groups = {
        name: [rng.randint(-5, 5) for _ in range(size)]
        for name, size in (("a", 3), ("hot", 900), ("z", 40))
    }
    rows = [
        (name, seq, amount)
        for name, amounts in groups.items()
        for seq, amount in enumerate(amounts)
    ]
    totals = [total for amounts in groups.values() for total in accumulate(amounts)]
    unordered_df = create_df(
        spark, "name string, turn bigint, amount bigint", rng.sample(rows, len(rows))
    )
    with configured(spark, LARGE_DATA_CONF):
        actual = add_running_total(
            unordered_df, ["name"], ["turn"], col("amount"), "total"
        )
    assert len(actual.inputFiles()) == 8
    assert_same_rows(actual, [(*row, total) for row, total in zip(rows, totals)])


def test_top_k_limits_each_group_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", col("id") % 2)
    actual = top_k(df, ["group"], [desc("id")], 1)
    assert_same_rows(actual, [(98, 0, 1), (99, 1, 1)])
    assert "row_number(), 1, Partial" in get_physical_plan(actual)


def test_update_matched_and_insert_missing(spark):
    target = create_df(spark, "id bigint, n bigint", [(1, 10), (2, 20), (3, 30)])
    source = create_df(spark, "id bigint, n bigint", [(1, 11), (2, None), (4, 44)])
    assert_same_rows(
        update_matched(target, source, ["id"]), [(1, 11), (2, 20), (3, 30)]
    )
    assert_same_rows(
        insert_missing(target, source, ["id"]), [(1, 10), (2, 20), (3, 30), (4, 44)]
    )


def test_latest_by_key_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "id bigint, step int, name string",
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")],
    )
    assert_same_rows(
        latest_by_key(df, ["id"], ["step"]), [(1, 2, None), (2, None, "c")]
    )


def test_conform_to_schema_defaults_missing_columns_and_preserves_explicit_nulls(spark):
    df = create_df(
        spark,
        "pid int, change_date string, songs_added bigint, extra int",
        [(7, "2024-01-02", None, 1)],
    )
    assert_same_rows(
        conform_to_schema(df, PLAYLIST_LOG),
        [(None, date(2024, 1, 2), "CHG", 7, None, None, None, 0)],
    )
