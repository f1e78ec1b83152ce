"""Data quality checks for the stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from trackdelta.functions.sets import fingerprint
from trackdelta.operators.constraints import find_violations
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.plans.captures.days import select_daily_snapshots, get_rows_for_captures
from trackdelta.schemas import SNAPSHOTS
from trackdelta.sources.scratch import materialise
from trackdelta.sources.tables import Snapshots

_PLAYLIST_KEY = ["capture_id", "pid"]


def find_constraint_violations(captures: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Find keys that violate a declared constraint, and capture IDs that have rows but are not in ``captures``."""
    tables = dict(zip(SNAPSHOTS, snapshots))
    violations = []
    for spec, df in tables.items():
        row_counts = df.groupBy("capture_id").agg(count("*").alias("n_rows"))
        unlogged = row_counts.join(captures, "capture_id", "anti").withColumn(
            "rule", lit("unlogged_capture")
        )
        violations.append(
            union_by_name([find_violations(spec, tables), unlogged]).withColumn(
                "table_name", lit(spec.name)
            )
        )
    return union_by_name(violations).select(
        "table_name", "rule", "capture_id", "pid", "sid", "n_rows"
    )


def with_stored_song_count(playlists: DataFrame, memberships: DataFrame) -> DataFrame:
    """Deduplicate playlist rows and add each playlist's distinct song count as ``stored_songs``."""
    song_counts = memberships.groupBy(*_PLAYLIST_KEY).agg(
        count_distinct("sid").alias("stored_songs")
    )
    return (
        playlists.distinct()
        .join(song_counts, _PLAYLIST_KEY, "left")
        .fillna(0, "stored_songs")
    )


def find_track_count_mismatches(
    captures: DataFrame, playlists: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Find playlists whose ``track_count`` is null or differs from the number of stored memberships."""
    expected = col("track_count")
    actual = col("stored_songs")
    mismatch_type = (
        when(expected.isNull(), "no_count")
        .when(actual == 0, "empty")
        .when(actual < expected, "short")
        .otherwise("long")
    )
    with_counts = with_stored_song_count(
        playlists.select(*_PLAYLIST_KEY, "track_count"), memberships
    )
    return get_rows_for_captures(
        with_counts.filter(~expected.eqNullSafe(actual)), captures
    ).select(
        "capture_id",
        "account_id",
        "snapshot_date",
        "pid",
        expected,
        actual,
        mismatch_type.alias("finding"),
    )


def count_shared_playlist_versions(
    captures: DataFrame, playlists: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count the distinct song sets captured per day for each playlist shared by multiple accounts.

    Copies are compared by fingerprint, which avoids collecting large playlists or comparing their followers pairwise.
    """
    playlist_day_key = ["snapshot_date", "pid"]
    copies = (
        get_rows_for_captures(playlists, select_daily_snapshots(captures))
        .select(*playlist_day_key, "capture_id")
        .distinct()
    )
    shared_playlists = (
        copies.groupBy(*playlist_day_key).count().filter(col("count") > 1)
    )
    copies = materialise(
        lookup_join(copies, shared_playlists, playlist_day_key, "semi")
    )
    shared_memberships = materialise(
        lookup_join(memberships, copies, _PLAYLIST_KEY).distinct()
    )

    fingerprints = shared_memberships.groupBy(*_PLAYLIST_KEY).agg(
        fingerprint("sid").alias("content")
    )
    versions = (
        copies.join(fingerprints, _PLAYLIST_KEY, "left")
        .groupBy(*playlist_day_key, "content")
        .agg(count("*").alias("copies"))
        .groupBy(*playlist_day_key)
        .agg(
            F.sum("copies").alias("n_accounts"),
            count("*").alias("n_versions"),
            F.max("copies").alias("majority_accounts"),
        )
    )
    accounts_per_song = shared_memberships.groupBy(*playlist_day_key, "sid").agg(
        count("*").alias("holders")
    )
    histogram = accounts_per_song.groupBy(*playlist_day_key, "holders").agg(
        count("*").alias("songs")
    )
    common_song_count = when(col("holders") == col("n_accounts"), col("songs"))
    return (
        versions.join(histogram, playlist_day_key, "left")
        .groupBy(*versions.columns)
        .agg(
            F.sum("songs").alias("songs_in_any"),
            F.sum(common_song_count).alias("songs_in_all"),
        )
        .fillna(0, ["songs_in_any", "songs_in_all"])
    )
