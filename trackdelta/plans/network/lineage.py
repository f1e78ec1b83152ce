"""Track playlists and songs across ID changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, explode, lower, sequence, struct

from trackdelta.functions.changes import ADD, DEL, is_change_type
from trackdelta.functions.text import null_if_empty
from trackdelta.operators.cooccurrence import find_most_frequent_partner
from trackdelta.operators.graph import resolve_chain_ends
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.similarity import find_similar_sets
from trackdelta.plans.history.memberships import get_membership_events
from trackdelta.plans.network.structure import NEAR_DUPLICATE_THRESHOLD
from trackdelta.schemas import ACCOUNT_DAY_KEY, PLAYLIST_LOG, SONG_CATALOG
from trackdelta.sources.scratch import materialise


def recreated_playlists(
    playlist_log: DataFrame,
    membership_log: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    within_days: int = 7,
) -> DataFrame:
    """Match each deleted playlist to near-duplicates that the same account added within ``within_days`` days."""
    event_key = [*PLAYLIST_LOG.key, "change_type"]
    deletions = playlist_log.filter(is_change_type(DEL)).withColumn(
        "deleted_on", col("change_date")
    )
    candidate_date = explode(
        sequence("deleted_on", date_add("deleted_on", within_days))
    ).alias("change_date")
    candidate_days = deletions.select(
        "account_id", "deleted_on", candidate_date
    ).distinct()
    additions = lookup_join(
        playlist_log.filter(is_change_type(ADD)), candidate_days, ACCOUNT_DAY_KEY
    )
    # Each addition is repeated once per deletion date it could match. Including that date and the account in every
    # set element acts as a blocking key, so only eligible pairs are compared.
    event_songs = materialise(
        lookup_join(
            membership_log,
            union_by_name([deletions, additions]).select(*event_key, "deleted_on"),
            event_key,
        ).select(
            struct(*event_key, "deleted_on").alias("event"),
            struct("account_id", "deleted_on", "sid").alias("song"),
        )
    )
    pairs = find_similar_sets(
        event_songs,
        "event",
        "song",
        threshold,
        is_left=lambda event: event.change_type == DEL,
    )
    return pairs.filter(col("left.pid") != col("right.pid")).select(
        "left.account_id",
        col("left.pid").alias("old_pid"),
        "left.deleted_on",
        col("right.pid").alias("new_pid"),
        col("right.change_date").alias("added_on"),
        col("shared").alias("shared_songs"),
        "similarity",
    )


def replacement_chains(membership_log: DataFrame, song_catalog: DataFrame) -> DataFrame:
    """Return each unavailable song's most frequent replacement and the final song in its replacement chain.

    A replacement removes an unavailable song from a playlist and adds one with the same title on the same day.
    """
    titles = song_catalog.select(
        *SONG_CATALOG.key, "available", null_if_empty(lower("name")).alias("title")
    ).dropna()
    group_key = struct(*PLAYLIST_LOG.key, "title").alias("group")
    events = lookup_join(
        get_membership_events(membership_log), titles, SONG_CATALOG.key
    )
    removals = events.filter(~col("added") & ~col("available"))
    removals = materialise(removals.select(group_key, col("sid").alias("item")))
    additions = events.filter("added").select(group_key, col("sid").alias("partner"))
    additions = materialise(
        lookup_join(additions, removals.select("group").distinct(), "group", "semi")
    )

    successors = materialise(find_most_frequent_partner(removals, additions)).toDF(
        "sid", "next_sid", "n_swaps"
    )
    chain_ends = resolve_chain_ends(successors.select("sid", "next_sid")).toDF(
        "sid", "final_sid", "hops"
    )
    return successors.join(chain_ends, "sid").withColumn(
        "hops", col("hops").cast("int")
    )
