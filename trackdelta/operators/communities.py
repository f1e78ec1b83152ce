"""Deterministic community detection on a bipartite graph, using greedy modularity optimisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from trackdelta.operators.joins import lookup_join
from trackdelta.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_metrics,
    release,
)

# Merging stops after the first iteration that improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.005


def _select_max_gain(candidates: DataFrame, key: str, candidate_col: str) -> DataFrame:
    """Return the candidate with the highest ``gain`` for each key, breaking ties by the lowest candidate."""
    best = F.min(struct((-col("gain")).alias("loss"), candidate_col))
    return candidates.groupBy(key).agg(
        best[candidate_col].alias(candidate_col), (-best["loss"]).alias("gain")
    )


def _modularity_gain(left_degree: str, right_degree: str, n_edges: int) -> Column:
    """Return the modularity gain from merging two communities of the given degrees that share ``weight`` edges."""
    return (
        col("weight") / n_edges
        - (col(left_degree) / n_edges) * (col(right_degree) / n_edges) / 2
    )


def _sum_link_weights(links: DataFrame) -> DataFrame:
    return links.groupBy("community", "neighbour").agg(F.sum("weight").alias("weight"))


def _compute_degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("community").agg(F.sum("weight").alias("degree"))


def _build_initial_links(
    edges: DataFrame, assignments: DataFrame, parent: str, child: str
) -> DataFrame:
    """Count the edges between each pair of initial communities, in both directions."""
    forward = struct(col(parent).alias("community"), col("founder").alias("neighbour"))
    reverse = struct(col("founder").alias("community"), col(parent).alias("neighbour"))
    return _sum_link_weights(
        lookup_join(edges, assignments, child).select(
            inline(array(forward, reverse)), lit(1).alias("weight")
        )
    )


def _select_merges(links: DataFrame, n_edges: int) -> DataFrame:
    """Match each community to its larger neighbour with the highest gain, unless it is itself a merge target."""
    degrees = _compute_degrees(links)
    candidates = (
        lookup_join(
            lookup_join(links, degrees, "community"),
            degrees.toDF("neighbour", "neighbour_degree"),
            "neighbour",
        )
        .filter(array("degree", "community") < array("neighbour_degree", "neighbour"))
        .withColumn("gain", _modularity_gain("degree", "neighbour_degree", n_edges))
        .filter(col("gain") > 0)
    )
    source = struct("community", lit(False).alias("picked"))
    target = struct(col("neighbour").alias("community"), lit(True).alias("picked"))
    return (
        _select_max_gain(candidates, "community", "neighbour")
        .select(inline(array(source, target)), "neighbour", "gain")
        .groupBy("community")
        .agg(
            F.max("neighbour").alias("merged_into"),
            F.max("gain").alias("gain"),
            bool_or("picked").alias("picked"),
        )
        .filter(~col("picked"))
    )


def _relabel_communities(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, merges.select(col("community").alias(column), "merged_into"), column, "left"
    )
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )


def detect_bipartite_communities(
    edges: DataFrame, parent: str, child: str, min_gain: float = MIN_MODULARITY_GAIN
) -> tuple[DataFrame, DataFrame]:
    """Return the parents and the children, each with a ``community`` labelled by its lowest parent ID.

    ``edges`` must be distinct and is read several times. Each parent starts in its own community, and each child is
    assigned to its lowest-degree parent. Adjacent communities are then merged, contracting the graph on each
    iteration. Finally, each child is reassigned to whichever of its parents' communities gives the highest gain.
    """
    parent_degrees = edges.groupBy(parent).agg(count("*").alias("size"))
    assignments, edge_metrics = materialise_with_metrics(
        lookup_join(edges, parent_degrees, parent)
        .groupBy(child)
        .agg(
            F.min(struct("size", parent))[parent].alias("founder"),
            count("*").alias("child_degree"),
        ),
        n_edges=F.sum("child_degree"),
    )
    n_edges = edge_metrics["n_edges"] or 1
    links = materialise(_build_initial_links(edges, assignments, parent, child))
    parents = parent_degrees.select(parent, col(parent).alias("community"))
    while True:
        merges, merge_metrics = materialise_with_metrics(
            _select_merges(links, n_edges), gain=F.sum("gain")
        )
        merged_links = _sum_link_weights(
            _relabel_communities(
                _relabel_communities(links, merges, "community"), merges, "neighbour"
            )
        )
        stale_dfs = links, parents, merges
        links, parents = materialise_all(
            merged_links, _relabel_communities(parents, merges, "community")
        )
        release(*stale_dfs)
        if not merge_metrics["gain"] or merge_metrics["gain"] < min_gain:
            break

    labels = parents.groupBy("community").agg(F.min(parent).alias("name"))
    labelled = lookup_join(
        parents, labels.join(_compute_degrees(links), "community"), "community"
    )
    parents = materialise(
        labelled.select(parent, col("name").alias("community"), "degree")
    )
    child_links = (
        lookup_join(edges, parents, parent)
        .groupBy(child, "community", "degree")
        .agg(count("*").alias("weight"))
    )
    candidates = lookup_join(child_links, assignments, child).withColumn(
        "gain", _modularity_gain("child_degree", "degree", n_edges)
    )
    return parents.drop("degree"), _select_max_gain(
        candidates, child, "community"
    ).drop("gain")
