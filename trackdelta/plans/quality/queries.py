"""Data quality queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackdelta.plans.ingest.payloads import parse_responses, read_responses
from trackdelta.plans.quality import agreement, logs, responses, snapshots
from trackdelta.schemas import (
    CAPTURES,
    LOGS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_LOG,
)
from trackdelta.sources.tables import (
    open_tables,
    read_snapshots,
    read_table,
    read_tables,
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows that violate a primary key, not-null or foreign key constraint."""
    tables = open_tables(spark, data_dir)
    return snapshots.find_constraint_violations(
        tables.read(CAPTURES), read_snapshots(tables)
    )


def track_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists whose reported track count differs from the number of stored memberships."""
    tables = read_tables(
        spark, data_dir, CAPTURES, PLAYLIST_SNAPSHOTS, MEMBERSHIP_SNAPSHOTS
    )
    return snapshots.find_track_count_mismatches(*tables)


def shared_playlist_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether accounts that share a playlist captured the same songs for it on each day."""
    tables = read_tables(
        spark, data_dir, CAPTURES, PLAYLIST_SNAPSHOTS, MEMBERSHIP_SNAPSHOTS
    )
    return snapshots.count_shared_playlist_versions(*tables)


def log_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that add an existing entity, or delete or change one that does not exist.

    These rows indicate a missing or partially written day.
    """
    return logs.find_invalid_transitions(
        {spec: read_table(spark, data_dir, spec) for spec in LOGS}
    )


def false_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a playlist was emptied, and flag likely fetch failures.

    A day is ``suspect`` if the playlist's next change re-adds more than half of the deleted songs.
    """
    return logs.find_emptied_playlists(read_table(spark, data_dir, MEMBERSHIP_LOG))


def healed_membership_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership log without the spurious deletions and re-additions caused by failed fetches.

    This keeps failed fetches from distorting membership intervals, retention and charts. Deletions of songs that were
    not re-added are preserved.
    """
    return logs.remove_false_deletions(read_table(spark, data_dir, MEMBERSHIP_LOG))


def rename_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify playlist and song renames as cosmetic or substantive.

    The cosmetic kinds, which a report may hide, are ``spacing``, ``unicode_form`` and ``case``. The substantive kinds
    are ``extended``, ``shortened`` and ``other``.
    """
    return logs.classify_renames(
        {spec: read_table(spark, data_dir, spec) for spec in (PLAYLIST_LOG, SONG_LOG)}
    )


def unlogged_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the replayed membership log and each account's latest snapshot."""
    tables = read_tables(
        spark, data_dir, MEMBERSHIP_LOG, CAPTURES, MEMBERSHIP_SNAPSHOTS
    )
    return agreement.find_unlogged_membership_changes(*tables)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged playlists and songs that have no catalog row and are therefore silently dropped from reports."""
    return agreement.find_catalog_gaps(open_tables(spark, data_dir))


def missing_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, how often each field that the monitor reads is missing from valid responses.

    This detects schema drift. If the service renames a field, nothing fails, but every song appears to be renamed or
    withdrawn.
    """
    return responses.count_missing_fields(
        parse_responses(read_responses(open_tables(spark, data_dir)))
    )
