"""Flatten valid payloads into playlists, songs and memberships.

``carried`` names run-level payload columns, such as the run date, to pass through to every output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from trackdelta.functions.evaluation import evaluate_once
from trackdelta.operators.grouping import split_possible_duplicates
from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.ingest.payloads import (
    DETAIL,
    LISTING,
    SONGS,
    is_kind,
    is_valid,
    get_valid_payloads,
)
from trackdelta.schemas import MEMBERSHIP_SNAPSHOTS, PLAYLIST_SNAPSHOTS, SONG_SNAPSHOTS

# Maximum number of song ids per follow-up request.
BATCH_SIZE = 500


def is_available(status: Column) -> Column:
    """Return whether a song is playable, meaning its privilege status is non-null and non-negative."""
    return coalesce(status >= 0, lit(False))


def playlists(payloads: DataFrame, *carried: str) -> DataFrame:
    """Explode valid listings into one row per playlist. Null and duplicate ids are kept for key validation."""
    return (
        get_valid_payloads(payloads, (LISTING,), "playlists", *carried)
        .select("*", posexplode("playlists").alias("position", "playlist"))
        .select(
            "capture_id",
            "seq",
            "position",
            col("playlist.id").alias("pid"),
            "playlist.name",
            "playlist.subscribed",
            col("playlist.trackCount").alias("track_count"),
            col("playlist.coverImgUrl").alias("cover_url"),
            *carried,
        )
    )


def extract_song_writes(payloads: DataFrame, *carried: str) -> DataFrame:
    """Return every song entry with a non-null id, paired with the privilege at the same position.

    Duplicate responses produce duplicate rows, which are harmless under last-write-wins.
    """
    status = col("entry.statuses")
    return (
        payloads.filter(is_kind(DETAIL, SONGS) & is_valid())
        .select(
            "*", posexplode(arrays_zip("songs", "statuses")).alias("position", "entry")
        )
        .select(
            "capture_id",
            "seq",
            "position",
            col("entry.songs.id").alias("sid"),
            "entry.songs.name",
            is_available(status).alias("available"),
            status.alias("status"),
            *carried,
        )
        .filter(col("sid").isNotNull())
    )


def extract_song_entries(
    payloads: DataFrame, kinds: tuple[str, ...] = (DETAIL, SONGS)
) -> DataFrame:
    """Apply :func:`extract_song_writes` to the deduplicated responses of the given kinds."""
    return extract_song_writes(
        get_valid_payloads(payloads, kinds, "kind", "verdict", "songs", "statuses")
    )


def _get_latest_song_records(writes: DataFrame) -> DataFrame:
    return latest_by_key(writes, SONG_SNAPSHOTS.key, ["seq", "position"]).drop(
        "position"
    )


def _extract_song_records(payloads: DataFrame, *carried: str) -> DataFrame:
    return extract_song_writes(payloads, *carried).select(
        *SONG_SNAPSHOTS.columns, "seq", "position", *carried
    )


def songs(payloads: DataFrame, *carried: str) -> DataFrame:
    """Return the latest record for each run and song."""
    return _get_latest_song_records(_extract_song_records(payloads, *carried))


def songs_of_stored(payloads: DataFrame, *carried: str) -> DataFrame:
    """Compute :func:`songs` for materialised payloads, shuffling only songs that may be duplicated within a run."""
    possible_duplicates, unique = split_possible_duplicates(
        _extract_song_records(payloads, *carried), SONG_SNAPSHOTS.key
    )
    return unique.drop("position").unionByName(
        _get_latest_song_records(possible_duplicates)
    )


def member_ids() -> Column:
    """Return a playlist detail's song ids: the inline songs followed by the overflow ids."""
    return concat("songs.id", "overflow")


def memberships(payloads: DataFrame, *carried: str) -> DataFrame:
    """Explode valid details into one row per member. Null and duplicate ids are kept for key validation."""
    details = payloads.withColumns(
        {"members": member_ids(), "n_inline": F.size("songs")}
    )
    is_inline = col("position") < col("n_inline")
    return (
        get_valid_payloads(details, (DETAIL,), "pid", "members", "n_inline", *carried)
        .select("*", posexplode("members").alias("position", "sid"))
        .select(
            "capture_id",
            "seq",
            "position",
            "pid",
            "sid",
            is_inline.alias("is_inline"),
            *carried,
        )
    )


SNAPSHOT_EXTRACTORS = {
    PLAYLIST_SNAPSHOTS: playlists,
    SONG_SNAPSHOTS: songs_of_stored,
    MEMBERSHIP_SNAPSHOTS: memberships,
}


def with_batches(payloads: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batches``: a detail's non-null overflow ids, split in order into arrays of up to ``size``."""

    def split_into_batches(ids: Column) -> Column:
        starts = when(
            F.size(ids) > 0, sequence(lit(1), F.size(ids), lit(size))
        ).otherwise(array())
        return transform(starts, lambda start: F.slice(ids, start, size))

    return payloads.withColumn(
        "batches", evaluate_once(array_compact("overflow"), split_into_batches)
    )


def batch_key(ids: Column) -> Column:
    """Return a batch's request key: its ids as a comma-separated string."""
    return array_join(ids.cast("array<string>"), ",")


def build_overflow_batches(payloads: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Build the follow-up requests needed to fetch each valid detail's overflow songs."""
    return (
        get_valid_payloads(with_batches(payloads, size), (DETAIL,), "pid", "batches")
        .select(
            "capture_id", "seq", "pid", posexplode("batches").alias("batch_no", "batch")
        )
        .withColumns({"n_ids": F.size("batch"), "ids": batch_key(col("batch"))})
        .drop("batch")
    )


def lacks_privileges() -> Column:
    return F.size("statuses") < F.size("songs")


def find_misaligned_payloads(payloads: DataFrame) -> DataFrame:
    """Find valid payloads whose song and privilege counts differ. Too few privileges is flagged as ``fatal``."""
    size_columns = {
        "n_songs": F.size("songs"),
        "n_privileges": F.size("statuses"),
        "fatal": lacks_privileges(),
    }
    misaligned = payloads.withColumns(size_columns).filter(
        col("n_songs") != col("n_privileges")
    )
    return get_valid_payloads(misaligned, (DETAIL, SONGS), "kind", *size_columns)


def find_write_conflicts(payloads: DataFrame) -> DataFrame:
    """Find songs with conflicting values within a run, and report the values kept by last-write-wins."""
    variants = (
        extract_song_entries(payloads)
        .groupBy("capture_id", "sid", "name", "available")
        .agg(count("*").alias("n"), F.max(struct("seq", "position")).alias("written"))
    )
    latest = max_by(struct("name", "available", "n"), "written")
    return (
        variants.groupBy("capture_id", "sid")
        .agg(
            F.sum("n").alias("n_entries"),
            count("*").alias("n_variants"),
            latest["name"].alias("kept_name"),
            latest["available"].alias("kept_available"),
            (F.sum("n") - latest["n"]).alias("n_overruled"),
        )
        .filter(col("n_variants") > 1)
    )
