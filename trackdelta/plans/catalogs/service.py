"""Service-wide song catalog and availability analysis, aggregated across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from trackdelta.functions.dates import zone_or_utc
from trackdelta.functions.text import null_if_empty
from trackdelta.operators.joins import find_common_values, lookup_join, union_by_name
from trackdelta.operators.ranking import add_row_number
from trackdelta.plans.captures.days import get_rows_for_captures
from trackdelta.sources.scratch import materialise

# A block is attributed to the region if the probability of it affecting all its accounts by chance is at most this.
_SIGNIFICANCE_LEVEL = 0.05


def build_merged_song_catalog(captures_df: DataFrame, songs_df: DataFrame) -> DataFrame:
    """Return one row per observed song, with its latest name, first and last seen times and blocked account count."""
    observations_df = get_rows_for_captures(
        songs_df, captures_df.select("capture_id", "account_id", "captured_at")
    )
    # Aggregate each song by account and by name in one pass; a song in every account never forms one skewed group.
    summaries_df = observations_df.groupingSets(
        [["sid", "account_id"], ["sid", "name"]], "sid", "account_id", "name"
    ).agg(
        F.min("captured_at").alias("first_seen"),
        F.max(struct("captured_at", "capture_id", "available")).alias("last"),
    )
    return summaries_df.groupBy("sid").agg(
        max_by("name", when(col("name").isNotNull(), col("last"))).alias("name"),
        count("name").alias("n_names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last.captured_at").alias("last_seen"),
        count("account_id").alias("n_accounts"),
        count_if(col("account_id").isNotNull() & ~col("last.available")).alias(
            "n_blocked"
        ),
    )


def find_playable_substitutes(current_songs_df: DataFrame) -> DataFrame:
    """For each song that an account cannot currently play, find the most widely playable song with the same title.

    Candidates that the account itself cannot play are excluded. To avoid a self-join on title, each title's
    candidates are ranked once, and each account gets the first rank that is not blocked for it.
    """
    songs_df = materialise(
        current_songs_df.withColumn("title", null_if_empty(lower(trim("name"))))
    )
    unplayable_df = songs_df.filter(~col("available"))
    unplayable_titles_df = (
        unplayable_df.select("account_id", "title").dropna().distinct()
    )
    candidates_df = (
        songs_df.filter("available")
        .groupBy("title", "sid")
        .agg(count("*").alias("n_accounts"))
    )
    candidates_df = lookup_join(
        candidates_df, unplayable_titles_df.select("title").distinct(), "title", "semi"
    )
    ranked_df = materialise(
        add_row_number(candidates_df, ["title"], [desc("n_accounts"), "sid"], "rank")
    )

    # The first unblocked rank is either 1 or immediately follows a blocked rank.
    blocked_df = find_common_values(
        unplayable_df.select("account_id", "sid"),
        unplayable_titles_df,
        ranked_df,
        "title",
    )
    blocked_df = lookup_join(blocked_df, ranked_df, ["title", "sid"])
    rank_and_next = array(
        struct("rank", lit(True).alias("blocked")),
        struct((col("rank") + 1).alias("rank"), lit(False).alias("blocked")),
    )
    first_unblocked_df = (
        union_by_name(
            [
                blocked_df.select("account_id", "title", inline(rank_and_next)),
                unplayable_titles_df.withColumns(
                    {"rank": lit(1), "blocked": lit(False)}
                ),
            ]
        )
        .groupBy("account_id", "title", "rank")
        .agg(bool_or("blocked").alias("blocked"))
        .filter(~col("blocked"))
        .groupBy("account_id", "title")
        .agg(F.min("rank").alias("rank"))
    )
    substitutes_df = lookup_join(
        first_unblocked_df,
        ranked_df.withColumnRenamed("sid", "substitute_sid"),
        ["title", "rank"],
    )
    return lookup_join(
        unplayable_df, substitutes_df, ["account_id", "title"], "left"
    ).select(
        "account_id",
        "sid",
        "name",
        "substitute_sid",
        coalesce("n_accounts", lit(0)).alias("n_accounts"),
    )


def find_regional_blocks(
    current_songs_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Find songs that no account in a time zone can play but accounts elsewhere can. Time zone is a proxy for region.

    ``evidence`` is ``single`` if only one account in the zone has the song, which is inconclusive. With more accounts
    it is ``strong`` if the block is statistically significant given the song's overall block rate, otherwise ``weak``.
    """
    zones_df = accounts_df.select(
        "account_id", zone_or_utc(col("time_zone")).alias("time_zone")
    )
    zone_stats_df = (
        lookup_join(current_songs_df, zones_df, "account_id", "left")
        .fillna("UTC", "time_zone")
        .groupBy("sid", "time_zone")
        .agg(count("*").alias("n_accounts"), count_if("available").alias("playable"))
    )
    # After the aggregation a song has one row per time zone, so the window is small however many accounts have it.
    total_playable, total_accounts = (
        F.sum(name).over(Window.partitionBy("sid"))
        for name in ("playable", "n_accounts")
    )
    p_value = F.pow(1 - total_playable / total_accounts, "n_accounts")
    evidence = (
        when(col("n_accounts") == 1, "single")
        .when(p_value <= _SIGNIFICANCE_LEVEL, "strong")
        .otherwise("weak")
    )
    return (
        zone_stats_df.withColumns(
            {"playable_elsewhere": total_playable, "evidence": evidence}
        )
        .filter((col("playable") == 0) & (col("playable_elsewhere") > 0))
        .drop("playable")
    )
