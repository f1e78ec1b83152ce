"""Change volume aggregates, spike detection and follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    min_by,
    struct,
    unix_date,
)

from trackdelta.functions.changes import (
    ADD,
    CHG,
    DEL,
    differs,
    is_change_type,
    playlist_aggregates,
)
from trackdelta.functions.dates import week_start
from trackdelta.schemas import ACCOUNT_DAY_KEY


def build_volume_cube(playlist_report: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cube change volumes by week, time zone and ``subscribed``. A null dimension marks a subtotal.

    Rows are pre-aggregated per account, so the cube expands two rows per account and week instead of the full log.
    """
    measures = [
        "playlists_added",
        "playlists_deleted",
        "playlists_renamed",
        "songs_added",
        "songs_deleted",
    ]
    return (
        playlist_report.groupBy(
            "account_id", week_start("change_date").alias("week_start"), "subscribed"
        )
        .agg(
            *playlist_aggregates(),
            count_if(is_change_type(CHG) & differs("name")).alias("playlists_renamed"),
        )
        .join(accounts, "account_id", "left")
        .fillna("UTC", "time_zone")
        .cube("week_start", "time_zone", "subscribed")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            count_distinct("account_id").alias("n_accounts"),
        )
    )


def detect_spikes(
    playlist_log: DataFrame,
    lookback_days: int = 14,
    spike_factor: int = 5,
    min_volume: int = 10,
) -> DataFrame:
    """Find days on which an account's song additions and deletions exceed ``spike_factor`` times its trailing mean.

    A day is evaluated only once the account's initial load is outside the lookback window.
    """
    volume = col("songs_added") + col("songs_deleted")
    daily_volumes = playlist_log.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.sum("songs_added").alias("songs_added"),
        F.sum("songs_deleted").alias("songs_deleted"),
        min_by("pid", struct(-volume, "pid")).alias("top_pid"),
    )
    account_window = Window.partitionBy("account_id").orderBy(unix_date("change_date"))
    lookback_volume = coalesce(
        F.sum(volume).over(account_window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    days_since_first_load = datediff(
        "change_date", F.min("change_date").over(account_window)
    )
    return (
        daily_volumes.withColumns(
            {"recent": lookback_volume, "age": days_since_first_load}
        )
        .filter((col("age") > lookback_days) & (volume >= min_volume))
        .filter(volume * lookback_days > spike_factor * col("recent"))
        .withColumn("usual_volume", col("recent") / lookback_days)
        .select(
            *ACCOUNT_DAY_KEY, "songs_added", "songs_deleted", "usual_volume", "top_pid"
        )
    )


def followers(playlist_report: DataFrame) -> DataFrame:
    """Return followers gained, lost and the running total for each subscribed playlist and day its followers changed.

    Adds for a playlist the account already follows, and deletes for one it does not follow, are ignored.
    """
    subscription_window = Window.partitionBy("account_id", "pid").orderBy("change_date")
    playlist_window = Window.partitionBy("pid").orderBy("change_date")
    return (
        playlist_report.filter(col("subscribed") & is_change_type(ADD, DEL))
        .withColumn(
            "previous_type", lag("change_type", default=DEL).over(subscription_window)
        )
        .filter(col("change_type") != col("previous_type"))
        .groupBy("pid", "change_date")
        .agg(
            count_if(is_change_type(ADD)).alias("gained"),
            count_if(is_change_type(DEL)).alias("lost"),
        )
        .withColumn(
            "followers", F.sum(col("gained") - col("lost")).over(playlist_window)
        )
    )
