"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.support import collect_rows, run_sql
from trackdelta.plans.trends import queries, sketches
from trackdelta.statements import load_statement


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05), key


def test_daily_reach(spark, data_dir):
    exact_sql = f"""SELECT snapshot_date, count(DISTINCT sid), count(DISTINCT pid), count(DISTINCT (pid, sid))
                FROM ({load_statement("snapshot_days")}) JOIN membership_snapshots USING (capture_id)
                GROUP BY ROLLUP (snapshot_date)"""
    results = queries.approx_daily_reach(spark, data_dir), run_sql(data_dir, exact_sql)
    assert_estimates_close(
        *({row[0]: row[1:] for row in collect_rows(result)} for result in results)
    )


def test_rolling_changes(spark, data_dir):
    ids_by_date = defaultdict(lambda: (set(), set(), set()))
    for day, *ids in collect_rows(
        run_sql(
            data_dir, "SELECT change_date, sid, pid, account_id FROM membership_log"
        )
    ):
        for distinct_ids, entity_id in zip(ids_by_date[day], ids):
            distinct_ids.add(entity_id)
    calendar = [
        min(ids_by_date) + timedelta(offset)
        for offset in range((max(ids_by_date) - min(ids_by_date)).days + 1)
    ]

    def count_distinct_in_window(end_date: date, window_days: int) -> tuple[int, ...]:
        daily_ids = [
            ids_by_date[end_date - timedelta(offset)] for offset in range(window_days)
        ]
        return tuple(len(set().union(*id_sets)) for id_sets in zip(*daily_ids))

    exact = {
        (end_date, window_days): count_distinct_in_window(end_date, window_days)
        for end_date in calendar
        for window_days in (7, 28)
    }
    assert_estimates_close(
        {
            row[:2]: row[2:]
            for row in collect_rows(queries.approx_rolling_changes(spark, data_dir))
        },
        exact,
    )


def test_playlist_sizes(spark, data_dir):
    exact_sql = f"""SELECT snapshot_date, coalesce(subscribed, false), list(stored_songs)
                FROM ({load_statement("snapshot_days")}) JOIN ({load_statement("playlist_sizes")}) USING (capture_id)
                GROUP BY ALL"""
    sizes_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(data_dir, exact_sql))
    }
    for day, subscribed, count, *quantiles, max_size in collect_rows(
        queries.approx_playlist_sizes(spark, data_dir)
    ):
        sizes = sizes_by_group.pop((day, subscribed))
        assert (count, max_size) == (len(sizes), max(sizes))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in sizes
            assert sum(size < estimate for size in sizes) / count <= probability + 0.005
            assert (
                sum(size <= estimate for size in sizes) / count >= probability - 0.005
            )
    assert not sizes_by_group


def assert_heavy_hitters(reported: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {sid for sid, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[0] for row in reported
    }
    for sid, estimate, total_changes in reported:
        assert (
            exact_counts[sid] >= 0.0008 * total
            and abs(estimate - exact_counts[sid]) <= 0.0002 * total
        )
        assert total_changes == total


def test_frequent_songs(spark, data_dir):
    exact_counts = Counter(
        run_sql(data_dir, "SELECT sid FROM membership_log")["sid"].to_pylist()
    )
    assert_heavy_hitters(
        collect_rows(queries.approx_frequent_songs(spark, data_dir)), exact_counts
    )


def test_saturated_sketch_retains_frequent_songs_at_threshold(spark):
    # Out of 1M rows, 100 songs are exactly at the 0.1% threshold, 100 are below it, and the rest appear once.
    row_id = col("id")
    sid = (
        when(row_id < 100_000, row_id % 100)
        .when(row_id < 179_900, 100 + row_id % 100)
        .otherwise(row_id)
    )
    log_df = spark.range(1_000_000).select(sid.alias("sid")).repartition(8)
    assert_heavy_hitters(
        collect_rows(sketches.find_frequent_songs(log_df)),
        Counter(log_df.toArrow()["sid"].to_pylist()),
    )
