"""Queries on the service's songs across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackdelta.plans.captures.current import read_current_songs
from trackdelta.plans.catalogs import service
from trackdelta.schemas import (
    CAPTURES,
    PLAYLIST_CATALOG,
    SONG_CATALOG,
    SONG_SNAPSHOTS,
    TableSpec,
)
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.tables import open_tables, read_accounts, read_tables


def service_song_catalog(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export a catalog of all songs observed by any account, with counts of name variants and blocked accounts."""
    catalog_df = service.build_merged_song_catalog(
        *read_tables(spark, data_dir, CAPTURES, SONG_SNAPSHOTS)
    )
    return export_parquet(
        catalog_df, output_path or new_scratch_path(spark, "service-songs")
    )


def playable_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a playable song with the same title for each song that an account cannot play."""
    return service.find_playable_substitutes(
        read_current_songs(open_tables(spark, data_dir))
    )


def regional_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs that are blocked in an entire time zone but playable elsewhere, rather than withdrawn globally."""
    tables = open_tables(spark, data_dir)
    return service.find_regional_blocks(
        read_current_songs(tables), read_accounts(tables)
    )
