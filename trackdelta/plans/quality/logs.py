"""Data quality checks for the change logs.

Windows are partitioned by account and entity, so each window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    lower,
    min_by,
    when,
)

from trackdelta.functions.changes import ADD, CHANGE_TYPES, CHG, DEL, is_change_type
from trackdelta.functions.text import composed, null_if_empty, tidy_spaces
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.plans.history.memberships import (
    membership_window,
    get_membership_events,
)
from trackdelta.schemas import ACCOUNT_DAY_KEY, LOG_NAMES, MEMBERSHIP_LOG, TableSpec


def union_logs(logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union several logs, tagging each row with its ``log_name``."""
    return union_by_name(
        log.select(lit(LOG_NAMES[spec]).alias("log_name"), "*")
        for spec, log in logs.items()
    )


def find_invalid_transitions(logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find invalid state transitions of a playlist, song or membership, which indicate a missing day."""

    def with_previous_change(spec: TableSpec, log: DataFrame) -> DataFrame:
        entity_window = Window.partitionBy(
            [name for name in spec.key if name != "change_date"]
        ).orderBy("change_date")
        return log.filter(is_change_type(*CHANGE_TYPES)).select(
            *spec.key,
            "change_type",
            lag("change_date").over(entity_window).alias("previous_date"),
            lag("change_type").over(entity_window).alias("previous_type"),
        )

    was_present = coalesce(col("previous_type") != DEL, lit(False))
    problem = (
        when(was_present & is_change_type(ADD), "added_while_present")
        .when(~was_present & is_change_type(DEL), "deleted_while_absent")
        .when(~was_present & is_change_type(CHG), "changed_while_absent")
    )
    return (
        union_logs(
            {spec: with_previous_change(spec, log) for spec, log in logs.items()}
        )
        .select(
            "log_name",
            *ACCOUNT_DAY_KEY,
            "pid",
            "sid",
            problem.alias("problem"),
            "previous_date",
            "previous_type",
        )
        .filter(col("problem").isNotNull())
    )


def find_emptied_playlists(membership_log: DataFrame) -> DataFrame:
    """Find days on which a playlist became empty, flagged ``suspect`` if its next change re-adds most of the songs."""
    playlist_day_key = ["account_id", "pid", "change_date"]
    added = col("added")
    was_present = lag(added, default=False).over(membership_window())
    is_readded_later = ~added & lead(added).over(membership_window())
    daily_changes = (
        get_membership_events(membership_log)
        .select(
            *playlist_day_key,
            added,
            (added.cast("int") - was_present.cast("int")).alias("growth"),
            when(is_readded_later, lead("change_date").over(membership_window())).alias(
                "back_on"
            ),
        )
        .groupBy(*playlist_day_key, "back_on")
        .agg(F.sum("growth").alias("growth"), count_if(~added).alias("lost"))
        .groupBy(*playlist_day_key)
        .agg(
            F.sum("growth").alias("growth"),
            F.sum("lost").alias("songs_lost"),
            F.min("back_on").alias("first_back_on"),
            min_by("lost", "back_on").alias("first_back"),
        )
    )
    playlist_window = Window.partitionBy("account_id", "pid").orderBy("change_date")
    readded_count = when(
        col("first_back_on") == col("next_date"), col("first_back")
    ).otherwise(0)
    return (
        daily_changes.withColumns(
            {
                "size": F.sum("growth").over(playlist_window),
                "next_date": lead("change_date").over(playlist_window),
            }
        )
        .filter((col("songs_lost") > 0) & (col("size") == 0))
        .select(
            *playlist_day_key,
            "songs_lost",
            "next_date",
            readded_count.alias("songs_back"),
        )
        .withColumn("suspect", 2 * col("songs_back") > col("songs_lost"))
    )


def remove_false_deletions(membership_log: DataFrame) -> DataFrame:
    """Return the log's additions and deletions, excluding delete/re-add pairs from ``suspect`` emptied playlists."""
    gap_key = ["account_id", "pid", "lost_on", "back_on"]
    suspect_days = find_emptied_playlists(membership_log).filter("suspect")
    gaps = suspect_days.select("account_id", "pid", "change_date", "next_date").toDF(
        *gap_key
    )
    added = col("added")
    change_date = col("change_date")
    window = membership_window()
    is_gap_start = ~added & lead(added).over(window)
    is_gap_end = added & ~lag(added).over(window)
    events = get_membership_events(membership_log).withColumns(
        {
            "lost_on": when(is_gap_start, change_date).when(
                is_gap_end, lag(change_date).over(window)
            ),
            "back_on": when(is_gap_start, lead(change_date).over(window)).when(
                is_gap_end, change_date
            ),
            "change_type": when(added, ADD).otherwise(DEL),
        }
    )
    return lookup_join(events, gaps, gap_key, "anti").select(*MEMBERSHIP_LOG.columns)


def classify_renames(logs: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Label each rename with a ``rename_kind``: the first normalisation step that makes both names equal, if any."""
    renames = union_logs(logs).filter(
        is_change_type(CHG) & (col("old_name") != col("new_name"))
    )
    old_name = col("old_name")
    new_name = col("new_name")
    cosmetic_kinds = []
    for kind, normalise in (
        ("spacing", tidy_spaces),
        ("unicode_form", composed),
        ("case", lower),
    ):
        renames = renames.withColumns(
            {f"old_{kind}": normalise(old_name), f"new_{kind}": normalise(new_name)}
        )
        old_name = col(f"old_{kind}")
        new_name = col(f"new_{kind}")
        cosmetic_kinds.append(when(old_name == new_name, kind))
    substantive_kind = (
        when(new_name.startswith(null_if_empty(old_name)), "extended")
        .when(old_name.startswith(null_if_empty(new_name)), "shortened")
        .otherwise("other")
    )
    return renames.select(
        "log_name",
        *ACCOUNT_DAY_KEY,
        coalesce("pid", "sid").alias("id"),
        "old_name",
        "new_name",
        coalesce(*cosmetic_kinds, substantive_kind).alias("rename_kind"),
    )
