"""Approximate aggregates using fixed-size, mergeable sketches, which avoid shuffling every distinct value."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    xxhash64,
)

from trackdelta.operators.joins import union_by_name
from trackdelta.plans.captures.days import select_daily_snapshots, get_rows_for_captures
from trackdelta.plans.quality.snapshots import with_stored_song_count

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_DISTINCT_COUNT_COLUMNS = {
    "n_songs": "sid",
    "n_playlists": "pid",
    "n_accounts": "account_id",
}


def _hll_sketch_aggregates(columns: Mapping[str, Column | str]) -> list[Column]:
    return [
        hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(name)
        for name, column in columns.items()
    ]


def _hll_union_estimates(sketch_columns: Sequence[str]) -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]


def estimate_daily_reach(captures: DataFrame, memberships: DataFrame) -> DataFrame:
    """Estimate distinct songs, playlists and memberships per snapshot date, plus an overall row with a null date."""
    columns = {
        "n_songs": "sid",
        "n_playlists": "pid",
        "n_memberships": xxhash64("pid", "sid"),
    }
    daily_sketches = (
        get_rows_for_captures(memberships, select_daily_snapshots(captures))
        .groupBy("snapshot_date")
        .agg(*_hll_sketch_aggregates(columns))
    )
    overall = daily_sketches.agg(*_hll_union_estimates(list(columns)))
    return union_by_name(
        [
            daily_sketches.withColumns(
                {name: hll_sketch_estimate(name) for name in columns}
            ),
            overall,
        ]
    )


def build_daily_change_sketches(membership_log: DataFrame) -> DataFrame:
    """Return one row per day with HyperLogLog sketches of the songs, playlists and accounts that changed."""
    return membership_log.groupBy("change_date").agg(
        *_hll_sketch_aggregates(_DISTINCT_COUNT_COLUMNS)
    )


def estimate_rolling_changes(
    daily_sketches: DataFrame, window_lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct changed songs, playlists and accounts for each trailing window length and end date."""
    window_days = explode(lit(list(window_lengths)))
    window_end_dates = sequence(
        "change_date", date_add("change_date", col("window_days") - 1)
    )
    estimates = (
        daily_sketches.withColumn("window_days", window_days)
        .withColumn("end_date", explode(window_end_dates))
        .groupBy("end_date", "window_days")
        .agg(*_hll_union_estimates(list(_DISTINCT_COUNT_COLUMNS)))
    )
    date_spine = daily_sketches.agg(
        sequence(F.min("change_date"), F.max("change_date")).alias("days")
    )
    return (
        date_spine.select(explode("days").alias("end_date"))
        .withColumn("window_days", window_days)
        .join(estimates, ["end_date", "window_days"], "left")
        .fillna(0)
    )


def estimate_playlist_size_quantiles(
    captures: DataFrame, playlists: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Estimate the median and upper percentiles of playlist size per day, for owned and subscribed playlists."""
    playlist_sizes = with_stored_song_count(
        playlists.select("capture_id", "pid", "subscribed"), memberships
    )
    quantiles = percentile_approx(
        "stored_songs", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_rows_for_captures(
            playlist_sizes.fillna(False, "subscribed"), select_daily_snapshots(captures)
        )
        .groupBy("snapshot_date", "subscribed")
        .agg(
            count("*").alias("n_playlists"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("stored_songs").alias("max_size"),
        )
    )


def find_frequent_songs(
    membership_log: DataFrame, min_share: float = 0.001, tolerance: float = 0.0002
) -> DataFrame:
    """Find songs with at least ``min_share`` of all membership changes, in one pass using a frequent-items sketch.

    A sketch with m counters overestimates a count by at most 3.5 / m of the total row count and never underestimates
    it. There are therefore no false negatives, and each count's error is at most ``tolerance`` times the row count.
    """
    max_songs = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(3.5 / tolerance)
    top_songs = call_function(
        "approx_top_k", col("sid"), lit(max_songs), lit(num_counters)
    )
    return (
        membership_log.agg(
            top_songs.alias("frequent"), count("*").alias("total_changes")
        )
        .select(inline("frequent").alias("sid", "n_changes"), "total_changes")
        .filter(col("n_changes") / col("total_changes") >= min_share)
    )
