"""Rank songs by the number of accounts that added them or were affected by their takedown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count_distinct, date_sub, desc, lag, when

from trackdelta.functions.changes import ADD, is_takedown, is_change_type
from trackdelta.functions.dates import is_in_period, week_start
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.ranking import add_row_number, top_k
from trackdelta.plans.history.memberships import build_membership_periods
from trackdelta.schemas import PLAYLIST_LOG, SONG_CATALOG

CHART_LENGTH = 20


def _reach() -> list[Column]:
    return [
        count_distinct("account_id").alias("n_accounts"),
        count_distinct("pid").alias("n_playlists"),
    ]


def _order_by_reach() -> list[Column]:
    return [desc("n_accounts"), desc("n_playlists"), asc("sid")]


def build_weekly_chart(
    membership_log: DataFrame, playlist_log: DataFrame, top_n: int = CHART_LENGTH
) -> DataFrame:
    """Rank each week's most added songs, with their previous week's rank. Initial playlist loads are excluded."""
    new_playlists = playlist_log.filter(is_change_type(ADD)).select(*PLAYLIST_LOG.key)
    weekly_additions = (
        lookup_join(
            membership_log.filter(is_change_type(ADD)),
            new_playlists,
            PLAYLIST_LOG.key,
            "anti",
        )
        .groupBy(week_start("change_date").alias("week_start"), "sid")
        .agg(*_reach())
    )
    song_window = Window.partitionBy("sid").orderBy("week_start")
    charted_last_week = lag("week_start").over(song_window) == date_sub("week_start", 7)
    previous_rank = when(charted_last_week, lag("place").over(song_window))
    return top_k(weekly_additions, ["week_start"], _order_by_reach(), top_n).select(
        "week_start",
        "place",
        "sid",
        "n_accounts",
        "n_playlists",
        previous_rank.alias("previous_place"),
    )


def rank_takedowns_by_impact(
    song_log: DataFrame, membership_log: DataFrame
) -> DataFrame:
    """Rank each day's song takedowns by the number of accounts and playlists that contained the song on that day."""
    song_key = SONG_CATALOG.key
    takedowns = song_log.filter(is_takedown()).select(*song_key, "change_date")
    periods = build_membership_periods(
        lookup_join(membership_log, takedowns.select(*song_key), song_key, "semi")
    )
    affected_memberships = lookup_join(
        periods,
        takedowns,
        song_key,
        where=is_in_period("change_date", "added_on", "removed_on"),
    )
    impact = (
        union_by_name([takedowns, affected_memberships])
        .groupBy("change_date", "sid")
        .agg(*_reach())
    )
    ranked = add_row_number(impact, ["change_date"], _order_by_reach(), "day_rank")
    return ranked.withColumn("day_rank", col("day_rank").cast("int"))
