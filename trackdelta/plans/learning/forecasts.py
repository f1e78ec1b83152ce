"""Forecasts for the fetcher and for listeners. Features are point-in-time correct to avoid data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    sequence,
    size,
    transform,
    unix_date,
    weekday,
    when,
)

from trackdelta.functions.changes import (
    ADD,
    DEL,
    is_restoration,
    is_takedown,
    is_change_type,
)
from trackdelta.functions.dates import max_date_subquery
from trackdelta.operators.joins import lookup_join
from trackdelta.plans.learning.classifier import train_and_score
from trackdelta.schemas import ACCOUNT_DAY_KEY
from trackdelta.sources.scratch import materialise

RETURN_DAYS = 7


def _playlist_features() -> dict[str, Column]:
    age = datediff("target_date", "first_seen")
    days_ago = transform("edit_dates", lambda day: datediff("target_date", day))

    def log_rate(events: Column, exposure: Column) -> Column:
        return log((size(events) + 0.3) / (exposure + 3))

    days_since_last_edit = coalesce(array_min(days_ago), age)
    just_emptied = (
        (datediff("target_date", "change_date") == 1)
        & (col("size") <= 0)
        & (col("songs_deleted") > 0)
    )
    return {
        "edit_rate": log_rate(days_ago, age),
        "recent_rate": log_rate(
            F.filter(days_ago, lambda days: days <= 14), least(age, lit(14))
        ),
        "weekday_rate": log_rate(
            F.filter(days_ago, lambda days: days % 7 == 0), age / 7
        ),
        "quiet_for": log(days_since_last_edit),
        "length": log1p(greatest("size", lit(0))),
        "just_emptied": just_emptied.cast("double"),
        "weekend": (weekday("target_date") >= 5).cast("double"),
    }


def playlist_changes(
    playlist_log: DataFrame, model_dir: str, test_days: int = 7, training_days: int = 28
) -> DataFrame:
    """Predict, for each of the last ``test_days``, whether each already existing playlist gains or loses songs.

    The model is trained on the preceding ``training_days``. Features use the playlist's full prior history.
    """
    playlist_window = Window.partitionBy("account_id", "pid").orderBy("change_date")
    has_song_changes = col("songs_added") + col("songs_deleted") > 0
    states = playlist_log.withColumns(
        {
            "first_seen": F.min("change_date").over(playlist_window),
            "edit_dates": collect_list(
                when(has_song_changes & ~is_change_type(ADD), col("change_date"))
            ).over(playlist_window),
            "size": F.sum(col("songs_added") - col("songs_deleted")).over(
                playlist_window
            ),
            "next_date": lead("change_date").over(playlist_window),
            "next_moved": lead(has_song_changes).over(playlist_window),
        }
    ).withColumn("log_end", max_date_subquery(playlist_log))
    # Each log row is the latest known state from the following day through the date of the next row, inclusive.
    start_date = greatest(
        date_add("change_date", 1), date_sub("log_end", test_days + training_days - 1)
    )
    end_date = coalesce("next_date", "log_end")
    changed = col("target_date").eqNullSafe(col("next_date")) & col("next_moved")
    features = _playlist_features()
    examples = materialise(
        states.filter(~is_change_type(DEL) & (start_date <= end_date))
        .withColumn("target_date", explode(sequence(start_date, end_date)))
        .withColumns(
            {
                **features,
                "changed": changed,
                "is_test": datediff("log_end", "target_date") < test_days,
            }
        )
        .select("account_id", "pid", "target_date", "changed", "is_test", *features)
    )
    train_df = examples.filter(~col("is_test"))
    test_df = examples.filter("is_test")
    return train_and_score(
        train_df, test_df, list(features), "changed", model_dir
    ).drop("is_test", *features)


def predict_song_returns(
    song_log: DataFrame, model_dir: str, test_days: int = 14
) -> DataFrame:
    """Predict whether a song is restored within a week, for the last ``test_days`` of takedowns with known outcomes.

    The model is trained on takedowns whose outcome window closed before the test period. Features cover the song's
    earlier restorations in any account and the number of same-day takedowns, since outages affect many songs at once.
    """
    account_song_window = Window.partitionBy("account_id", "sid").orderBy(
        unix_date("change_date")
    )
    returned = (
        bool_or("new_available")
        .over(account_song_window.rangeBetween(1, RETURN_DAYS))
        .eqNullSafe(True)
    )
    takedowns = song_log.withColumn("returned", returned).filter(is_takedown())

    availability_changes = song_log.filter(is_takedown() | is_restoration())
    song_window = Window.partitionBy("sid").orderBy("change_date")
    song_stats = availability_changes.groupBy("sid", "change_date").agg(
        count_if(is_takedown()).alias("accounts_hit"),
        bool_or(is_restoration()).alias("came_back"),
    )
    daily_stats = song_stats.groupBy("change_date").agg(
        count_if(col("accounts_hit") > 0).alias("songs_hit")
    )
    song_stats = song_stats.withColumn(
        "comebacks", count_if("came_back").over(song_window)
    )
    account_stats = availability_changes.groupBy(*ACCOUNT_DAY_KEY).agg(
        count_if(is_takedown()).alias("account_losses")
    )
    for stats, join_key in (
        (song_stats, ["sid", "change_date"]),
        (daily_stats, "change_date"),
        (account_stats, ACCOUNT_DAY_KEY),
    ):
        takedowns = lookup_join(takedowns, stats, join_key)

    features = {
        name: log1p(name)
        for name in ("comebacks", "accounts_hit", "songs_hit", "account_losses")
    }
    features["has_come_back"] = (col("comebacks") > 0).cast("double")
    examples = materialise(
        takedowns.withColumns(
            {**features, "age": datediff(max_date_subquery(song_log), "change_date")}
        ).select("account_id", "sid", "change_date", "returned", "age", *features)
    )
    test_df = examples.filter(
        col("age").between(RETURN_DAYS, RETURN_DAYS + test_days - 1)
    )
    train_df = examples.filter(col("age") >= 2 * RETURN_DAYS + test_days)
    return train_and_score(
        train_df, test_df, list(features), "returned", model_dir
    ).drop("age", *features)
