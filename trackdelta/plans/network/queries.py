"""Queries on how playlists and songs relate across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackdelta.plans.network import editions, lineage, structure
from trackdelta.schemas import MEMBERSHIP_LOG, PLAYLIST_LOG, SONG_CATALOG, SONG_LOG
from trackdelta.sources.tables import open_tables, read_tables


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.current_edges(open_tables(spark, data_dir))


def songs_listed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs that co-occur with each song in the most playlists.

    A pair must share at least two playlists. Playlists of any size are included, and each is counted once regardless
    of how many accounts follow it.
    """
    return structure.top_cooccurring_songs(_edges(spark, data_dir))


def near_copy_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate playlists.

    Their song sets must have a Jaccard similarity of at least 0.8. The search is exact.
    """
    return structure.find_near_duplicates(_edges(spark, data_dir))


def playlist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of playlists linked by shared songs.

    Components have no songs in common, so they identify isolated groups and could be processed as independent shards.
    """
    return structure.find_playlist_components(_edges(spark, data_dir))


def playlist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of playlists and songs with dense internal links and sparse external links."""
    return structure.detect_communities(_edges(spark, data_dir))


def song_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's centrality in the playlist-song graph.

    The score is PageRank after 20 iterations of a song-to-playlist-to-song random walk. Scores sum to 1.
    """
    return structure.compute_song_pagerank(_edges(spark, data_dir))


def recreated_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted playlists that were recreated under a new ID within a week.

    Playlists are matched on their songs (Jaccard similarity of at least 0.8), so history can be tracked across IDs.
    """
    return lineage.recreated_playlists(
        *read_tables(spark, data_dir, PLAYLIST_LOG, MEMBERSHIP_LOG)
    )


def song_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve withdrawn songs through their re-releases to their current IDs.

    A re-release is inferred when an unavailable song is replaced by one with the same title. A chain that reaches a
    cycle has no final ID.
    """
    return lineage.replacement_chains(
        *read_tables(spark, data_dir, MEMBERSHIP_LOG, SONG_CATALOG)
    )


def match_song_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editions of the same work, so that an unavailable song can be mapped to an available edition."""
    return editions.song_editions(
        *read_tables(spark, data_dir, SONG_CATALOG, SONG_LOG, MEMBERSHIP_LOG)
    )
