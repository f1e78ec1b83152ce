"""Queries on fetched runs and their raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackdelta.plans.ingest import flatten, payloads, tuning
from trackdelta.schemas import ACCOUNTS, CAPTURES, FETCH_RUNS, RESPONSES, SONG_SNAPSHOTS
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.scratch import materialise, new_scratch_path
from trackdelta.sources.tables import open_tables, read_table, read_tables


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.read_responses(open_tables(spark, data_dir))


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.parse_responses(_read_responses(spark, data_dir))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response with its verdict and parsed content."""
    parsed_columns = [
        "code",
        "verdict",
        "playlists",
        "pid",
        "songs",
        "statuses",
        "overflow",
    ]
    return (
        _read_payloads(spark, data_dir)
        .select(*RESPONSES.key, "kind", *parsed_columns)
        .distinct()
    )


def valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid responses: those with code 200 and, for listings, no further pages."""
    validated = payloads.judge_responses(_read_responses(spark, data_dir))
    return (
        validated.filter(payloads.is_valid())
        .select(*RESPONSES.key, "kind", "request_key")
        .distinct()
    )


def response_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each response's code, verdict and entry count, and write invalid responses to quarantine.

    The verdict is ``malformed`` if the body is not a single JSON object, ``bad_code`` if the code is not 200,
    ``partial`` for a listing with further pages, and ``valid`` otherwise.
    """
    validated = materialise(
        payloads.clear_valid_bodies(_read_payloads(spark, data_dir))
        .select(
            *RESPONSES.columns,
            "code",
            "verdict",
            payloads.entry_count().alias("n_entries"),
        )
        .distinct()
    )
    export_parquet(
        payloads.get_quarantined_responses(validated),
        output or new_scratch_path(spark, "quarantine"),
        by="verdict",
    )
    return validated.select(*RESPONSES.key, "kind", "code", "verdict", "n_entries")


def extract_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the playlists of every valid listing, with their positions."""
    return flatten.playlists(_read_payloads(spark, data_dir))


def song_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song entry's privilege status and whether it is playable."""
    entries = flatten.extract_song_entries(_read_payloads(spark, data_dir))
    return entries.select(*RESPONSES.key, "position", "sid", "status", "available")


def extract_inline_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the songs included inline in playlist details."""
    return flatten.extract_song_entries(
        _read_payloads(spark, data_dir), (payloads.DETAIL,)
    ).drop("status")


def extract_batch_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the songs returned by follow-up batch requests."""
    return flatten.extract_song_entries(
        _read_payloads(spark, data_dir), (payloads.SONGS,)
    ).drop("status")


def extract_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each run and song, with the ``seq`` of its source response."""
    return flatten.songs(_read_payloads(spark, data_dir))


def dedupe_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each run's songs into snapshot rows, keeping the last write per song."""
    return extract_songs(spark, data_dir).select(*SONG_SNAPSHOTS.columns)


def extract_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the members of every valid playlist detail, with their positions."""
    return flatten.memberships(_read_payloads(spark, data_dir))


def overflow_batches(
    spark: SparkSession, data_dir: str, size: int = flatten.BATCH_SIZE
) -> DataFrame:
    """Build the follow-up requests for songs that a playlist detail lists by id only."""
    return flatten.build_overflow_batches(_read_payloads(spark, data_dir), size)


def merged_song_batches(
    spark: SparkSession, data_dir: str, size: int = flatten.BATCH_SIZE
) -> DataFrame:
    """Plan the fewest follow-up requests needed to fetch all of a run's songs, batching across playlists."""
    return tuning.plan_merged_batches(_read_payloads(spark, data_dir), size)


def misaligned_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose song and privilege counts differ."""
    return flatten.find_misaligned_payloads(_read_payloads(spark, data_dir))


def song_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs whose stored value depends on the order of writes within a run."""
    return flatten.find_write_conflicts(_read_payloads(spark, data_dir))


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per request attempt, for tuning the retry limit and delay."""
    return tuning.compute_retry_yield(_read_responses(spark, data_dir))
