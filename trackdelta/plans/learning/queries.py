"""Queries that train a model, save it with a report to ``output`` or scratch space, and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackdelta.plans.learning import forecasts, recommendations, segments
from trackdelta.schemas import MEMBERSHIP_LOG, PLAYLIST_LOG, SONG_LOG
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.tables import read_table


def predict_playlist_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each playlist's predicted change probability and actual outcome for each of the last seven days.

    The fetcher can use this to prioritise playlists. The model is trained on earlier days only.
    """
    playlist_log = read_table(spark, data_dir, PLAYLIST_LOG)
    return forecasts.playlist_changes(
        playlist_log, output or new_scratch_path(spark, "model")
    )


def predict_song_return(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each recent takedown's predicted probability of restoration within a week, and the actual outcome."""
    return forecasts.predict_song_returns(
        read_table(spark, data_dir, SONG_LOG),
        output or new_scratch_path(spark, "model"),
    )


def recommend_songs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend the ten songs most likely to be added to each playlist next.

    The last 14 days are held out, and the report compares hits on them against a popularity baseline.
    """
    membership_log = read_table(spark, data_dir, MEMBERSHIP_LOG)
    return recommendations.recommend(
        membership_log, output or new_scratch_path(spark, "model")
    )


def cluster_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster accounts into five activity segments, so that each can be given its own capture schedule."""
    playlist_log = read_table(spark, data_dir, PLAYLIST_LOG)
    return segments.segment_accounts(
        playlist_log, output or new_scratch_path(spark, "model")
    )
