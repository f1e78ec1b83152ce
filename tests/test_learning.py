"""Model tests for row coverage, holdout quality, leakage of future data and determinism."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, when

from tests.support import assert_same_rows, configured, collect_rows, run_sql
from trackdelta.plans.learning import forecasts, queries, recommendations, segments
from trackdelta.schemas import MEMBERSHIP_LOG, PLAYLIST_LOG, SONG_LOG
from trackdelta.sources.tables import read_table


def area_under_roc(scored: pd.DataFrame, label: str) -> float:
    positives = scored[label].sum()
    negatives = (~scored[label]).sum()
    return (
        (
            scored.probability.rank()[scored[label]].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )


def get_cutoff_date(log, days: int):
    return log.agg(F.max("change_date")).first()[0] - timedelta(days)


@pytest.mark.parametrize(
    "query, label, floor",
    [
        (queries.predict_playlist_change, "changed", 0.70),
        (queries.predict_song_return, "returned", 0.65),
    ],
)
def test_forecasts_meet_minimum_holdout_auc(
    spark, large_sample_dir, tmp_path, query, label, floor
):
    auc = area_under_roc(
        query(spark, large_sample_dir, str(tmp_path)).toArrow().to_pandas(), label
    )
    assert auc >= floor
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    assert (tmp_path / "model").is_dir()


def test_playlist_forecast_covers_active_playlists_without_leakage(
    spark, awkward_dir, tmp_path
):
    log = read_table(spark, awkward_dir, PLAYLIST_LOG)
    scored = forecasts.playlist_changes(log, f"{tmp_path}/a")
    expected_sql = """
        SELECT t.account_id, t.pid, target_date, coalesce(n.songs_added + n.songs_deleted > 0, false)
        FROM (SELECT DISTINCT account_id, pid, (SELECT max(change_date) FROM playlist_log) - back::INT AS target_date
              FROM playlist_log, range(7) r(back)) t
        ASOF JOIN playlist_log p ON p.account_id = t.account_id AND p.pid = t.pid AND target_date > p.change_date
        LEFT JOIN playlist_log n ON n.account_id = t.account_id AND n.pid = t.pid AND n.change_date = target_date
        WHERE p.change_type <> 'DEL'"""
    assert_same_rows(
        scored.where("probability BETWEEN 0 AND 1").drop("probability"),
        run_sql(awkward_dir, expected_sql),
    )

    holdout_start = get_cutoff_date(log, 6)
    altered = log.withColumn(
        "songs_added",
        when(col("change_date") < holdout_start, col("songs_added")).otherwise(9),
    )
    rescored = forecasts.playlist_changes(altered.repartition(3), f"{tmp_path}/b")
    assert_same_rows(
        *(
            df.where(col("target_date") == holdout_start).drop("changed")
            for df in (scored, rescored)
        )
    )


def test_return_forecast_covers_recent_takedowns_without_leakage(
    spark, awkward_dir, tmp_path
):
    log = read_table(spark, awkward_dir, SONG_LOG)
    scored = forecasts.predict_song_returns(log, f"{tmp_path}/a")
    expected_sql = """
        SELECT account_id, sid, change_date,
               EXISTS (FROM song_log r WHERE r.account_id = t.account_id AND r.sid = t.sid AND r.new_available
                                         AND r.change_date - t.change_date BETWEEN 1 AND 7)
        FROM song_log t
        WHERE change_type = 'CHG' AND old_available AND NOT new_available
          AND (SELECT max(change_date) FROM song_log) - change_date BETWEEN 7 AND 20"""
    assert_same_rows(
        scored.where("probability BETWEEN 0 AND 1").drop("probability"),
        run_sql(awkward_dir, expected_sql),
    )

    is_after_cutoff = col("change_date") > get_cutoff_date(log, 7)
    altered = log.withColumn("new_available", is_after_cutoff | col("new_available"))
    rescored = forecasts.predict_song_returns(altered, f"{tmp_path}/b")
    assert_same_rows(scored.drop("returned"), rescored.drop("returned"))


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, tmp_path):
    recommended = collect_rows(
        queries.recommend_songs(spark, large_sample_dir, str(tmp_path)).select(
            "pid", "sid"
        )
    )
    holdout_sql = """SELECT pid, sid FROM membership_log
               WHERE change_type = 'ADD' AND change_date > (SELECT max(change_date) - 14 FROM membership_log)"""
    quality = json.loads((tmp_path / "quality.json").read_text())
    assert quality["hits"] == len(
        set(recommended) & set(collect_rows(run_sql(large_sample_dir, holdout_sql)))
    )
    assert quality["hits"] > 2 * quality["popularity_hits"] > 0


def test_recommendations_are_top_k_unseen_songs_without_leakage(
    spark, awkward_dir, tmp_path
):
    log = read_table(spark, awkward_dir, MEMBERSHIP_LOG)
    is_train = col("change_date") <= get_cutoff_date(log, 14)
    recommended = recommendations.recommend(log, f"{tmp_path}/a", k=3)

    seen = set(
        collect_rows(
            log.where(is_train & (col("change_type") == "ADD")).select("pid", "sid")
        )
    )
    playlist_groups, songs = (
        spark.read.parquet(f"{tmp_path}/a/{name}") for name in ("circles", "songs")
    )
    scores = (
        playlist_groups.join(songs, ["circle_type", "circle_id"])
        .groupBy("pid", "sid")
        .agg(F.max("score"))
        .collect()
    )
    assert len(scores) == len({pid for pid, _ in seen}) * len({sid for _, sid in seen})
    candidates = defaultdict(list)
    for pid, sid, score in scores:
        candidates[pid] += [] if (pid, sid) in seen else [(-score, sid)]
    expected = [
        (pid, rank, sid, -score)
        for pid in candidates
        for rank, (score, sid) in enumerate(sorted(candidates[pid])[:3], 1)
    ]
    assert_same_rows(recommended, expected)

    altered = log.withColumn(
        "sid", when(is_train, col("sid")).otherwise(77)
    ).repartition(3)
    assert_same_rows(
        recommendations.recommend(altered, f"{tmp_path}/b", k=3), recommended
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_segments_are_compact_and_deterministic(request, spark, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    segmented = queries.cluster_accounts(spark, data_dir, f"{tmp_path}/a")
    features_sql = """SELECT account_id, count(DISTINCT pid), count(DISTINCT change_date), sum(songs_added)::BIGINT,
                         sum(songs_deleted)::BIGINT FROM playlist_log GROUP BY ALL"""
    assert_same_rows(segmented.drop("segment"), run_sql(data_dir, features_sql))

    accounts = segmented.toArrow().to_pandas()
    points = np.log1p(accounts[list(segments.FEATURES)].clip(lower=0))
    points = ((points - points.mean()) / points.std(ddof=0)).fillna(0)
    squared_errors = (points - points.groupby(accounts.segment).transform("mean")) ** 2
    assert squared_errors.to_numpy().sum() <= 0.45 * (points**2).to_numpy().sum()
    assert set(accounts.segment) <= set(
        range(len(json.loads((tmp_path / "a/model.json").read_text())["centres"]))
    )

    repartitioned = read_table(spark, data_dir, PLAYLIST_LOG).repartition(3)
    with configured(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert_same_rows(
            segments.segment_accounts(repartitioned, f"{tmp_path}/b"), segmented
        )


def test_identical_accounts_share_one_segment(spark, tmp_path):
    columns = {
        "pid": lit(1),
        "change_date": current_date(),
        "songs_added": lit(-3),
        "songs_deleted": lit(2),
    }
    log = spark.range(7).toDF("account_id").withColumns(columns)
    assert_same_rows(
        segments.segment_accounts(log, str(tmp_path)).select("segment"), [(0,)] * 7
    )
