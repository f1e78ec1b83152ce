"""Analyse the bipartite playlist-song graph built from every account's latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from trackdelta.operators.communities import detect_bipartite_communities
from trackdelta.operators.cooccurrence import find_top_partners
from trackdelta.operators.graph import (
    bipartite_pagerank,
    connected_components,
    build_star_edges,
)
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.similarity import find_similar_sets
from trackdelta.plans.captures.current import read_current_rows
from trackdelta.schemas import MEMBERSHIP_SNAPSHOTS
from trackdelta.sources.scratch import materialise
from trackdelta.sources.tables import Tables

NEAR_DUPLICATE_THRESHOLD = 0.8


def current_edges(tables: Tables) -> DataFrame:
    """Materialise the (``pid``, ``sid``) edges of the latest snapshots, deduplicated across accounts."""
    return materialise(
        read_current_rows(tables, MEMBERSHIP_SNAPSHOTS).select("pid", "sid").distinct()
    )


def top_cooccurring_songs(
    edges: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each song's top ``k`` co-occurring songs; ``confidence`` is the fraction of its playlists with both."""
    degrees = edges.groupBy("sid").agg(count("*").alias("n_playlists"))
    return (
        find_top_partners(edges, "pid", "sid", k, min_shared)
        .join(degrees, "sid")
        .select(
            "sid",
            "place",
            col("partner").alias("other_sid"),
            col("shared").alias("shared_playlists"),
            (col("shared") / col("n_playlists")).alias("confidence"),
        )
    )


def find_near_duplicates(
    edges: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find all playlist pairs whose song sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(edges, "pid", "sid", threshold).filter(
        col("left") < col("right")
    )
    return pairs.toDF("pid_a", "pid_b", "shared_songs", "similarity")


def find_playlist_components(edges: DataFrame) -> DataFrame:
    """Label each playlist with the minimum ``pid`` and the size of its connected component."""
    roots = connected_components(build_star_edges(edges, ["sid"], "pid")).toDF(
        "pid", "root"
    )
    # Assign each song to its minimum playlist ID so that it is counted only once per component.
    min_pid_per_song = edges.groupBy("sid").agg(F.min("pid").alias("pid"))
    playlists = materialise(
        union_by_name([edges.select("pid"), min_pid_per_song])
        .groupBy("pid")
        .agg(count("sid").alias("own_songs"))
        .join(roots, "pid", "left")
        .select("pid", coalesce("root", "pid").alias("component_pid"), "own_songs")
    )
    component_sizes = playlists.groupBy("component_pid").agg(
        count("*").alias("n_playlists"), F.sum("own_songs").alias("n_songs")
    )
    return lookup_join(playlists.drop("own_songs"), component_sizes, "component_pid")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each playlist and song to a community, labelled by the community's minimum playlist ID."""
    nodes = zip(("playlist", "song"), detect_bipartite_communities(edges, "pid", "sid"))
    return union_by_name(
        df.select(lit(node_type), "*").toDF("node_type", "node_id", "community")
        for node_type, df in nodes
    )


def compute_song_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each song's PageRank using a song-to-playlist-to-song random walk."""
    return bipartite_pagerank(
        edges, "sid", "pid", iterations, damping
    ).withColumnRenamed("degree", "n_playlists")
