"""Iterative graph algorithms implemented with joins and aggregations.

Iterations are checkpointed to shared scratch storage, so losing an executor costs only the work since the last
checkpoint. Each checkpoint is deleted once the next is written. Adjacency lists are never collected, so hubs
(high-degree nodes) are no harder to process than other nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from trackdelta.functions.sets import fingerprint
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.similarity import twins
from trackdelta.session import run_in_parallel, get_shuffle_partitions
from trackdelta.sources.scratch import materialise, materialise_with_metrics, release

# A node with more edges than this is a hub, and its edges are salted across several tasks to avoid skew.
EDGES_PER_SALT = 10_000

_PASSES_PER_CHECKPOINT = 4


def build_star_edges(df: DataFrame, group_cols: Sequence[str], node: str) -> DataFrame:
    """Link each node to the lowest node in its group, which gives the same connectivity as linking all pairs."""
    centres = df.groupBy(*group_cols).agg(
        F.min(node).alias("centre"), F.max(node).alias("last")
    )
    return lookup_join(
        df, centres.filter(col("centre") < col("last")), group_cols
    ).select(node, "centre")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("high", "low")
    return lookup_join(links, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the lowest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return lookup_join(links, _find_min_neighbours(links), "high").select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the lowest node connected to it. Those lowest nodes are omitted.

    ``edges`` must have two columns. Large-star and small-star steps (Kiveris et al., 2014) reduce each component to a
    star. The number of iterations grows with the logarithm of the component's size, not with its diameter.
    """

    def checkpoint_links(links: DataFrame) -> tuple[DataFrame, dict]:
        return materialise_with_metrics(
            links.filter("high != low").distinct(), content=fingerprint("high", "low")
        )

    links, metrics = checkpoint_links(
        edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
            "high", "low"
        )
    )
    previous_metrics = None
    while metrics != previous_metrics:
        previous_links, previous_metrics = links, metrics
        links, metrics = checkpoint_links(_small_star(_large_star(links)))
        release(previous_links)
    return links.toDF("node", "component")


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Return each ``node``, the ``end`` of its successor chain and the ``hops`` to it. Both are null for cycles.

    ``successors`` must have two columns and one row per node. Pointer jumping doubles the distance covered on each
    iteration. If an iteration resolves no new nodes, all remaining nodes lead into cycles.
    """
    is_done = col("done")
    paths = successors.toDF("node", "end").withColumns(
        {"hops": lit(1).cast("bigint"), "done": lit(False)}
    )
    n_done = 0
    while True:
        next_paths = paths.toDF("end", "onward_end", "onward_hops", "onward_done")
        extended_paths = lookup_join(
            paths.filter(~is_done), next_paths, "end", "left"
        ).select(
            "node",
            coalesce("onward_end", "end").alias("end"),
            (col("hops") + coalesce("onward_hops", lit(0))).alias("hops"),
            coalesce("onward_done", lit(True)).alias("done"),
        )
        previous_paths = paths
        paths = union_by_name([paths.filter(is_done), extended_paths])
        paths, metrics = materialise_with_metrics(
            paths, done=count_if(is_done), nodes=count("*")
        )
        release(previous_paths)
        if metrics["done"] in (n_done, metrics["nodes"]):
            return paths.select(
                "node",
                *(when(is_done, col(name)).alias(name) for name in ("end", "hops")),
            )
        n_done = metrics["done"]


class _CachedEdges:
    """Edges for one direction of a random walk, partitioned by source and cached so no iteration shuffles or sorts them.

    If any sources are hubs, their edges are salted and their values replicated to each salt. Otherwise the previous
    step's sums are already partitioned by the join key, which saves a shuffle.
    """

    def __init__(self, edges: DataFrame, source: str, target: str, has_hubs: bool):
        self.source, self.target = source, target
        self.keys = [source, "salt"] if has_hubs else [source]
        salted = edges.withColumn(
            "salt", pmod(F.hash(target), col(f"{source}_salts")) + 1
        )
        partitioned = salted.repartition(
            get_shuffle_partitions(edges.sparkSession), *self.keys
        )
        self.edges = partitioned.select(
            *self.keys, target, f"{target}_salts", "share"
        ).persist()

    def pass_on(self, values: DataFrame, contribution: Column) -> DataFrame:
        """Compute each target's ``value`` as the sum of ``contribution`` over its incoming edges."""
        if "salt" in self.keys:
            values = values.withColumn(
                "salt", explode(sequence(lit(1), f"{self.source}_salts"))
            )
        return (
            self.edges.join(values.hint("shuffle_hash"), self.keys)
            .groupBy(self.target)
            .agg(
                F.sum(contribution).alias("value"),
                F.max(f"{self.target}_salts").alias(f"{self.target}_salts"),
            )
        )


def bipartite_pagerank(
    edges: DataFrame,
    node: str,
    via: str,
    n_iterations: int,
    damping: float,
    edges_per_salt: int = EDGES_PER_SALT,
) -> DataFrame:
    """Compute each node's PageRank ``score`` and ``degree`` for a random walk from node to ``via`` to node.

    ``edges`` must be distinct and is read several times. Nodes with identical neighbours always have the same score,
    so they are collapsed into one weighted node. The projected graph of nodes that share a ``via`` is never built.
    """
    classes = twins(edges, node, via)
    n_nodes = max(classes.count(), 1)
    weights = classes.groupBy(col("representative").alias(node), "size").agg(
        count("*").alias("twins")
    )
    weighted_edges = lookup_join(edges, weights, node)
    via_degrees = weighted_edges.groupBy(via).agg(
        F.sum("twins").alias("length"), count("*").alias("classes")
    )
    transitions, has_hubs = materialise_with_metrics(
        lookup_join(weighted_edges, via_degrees, via).select(
            node,
            via,
            (col("twins") / col("size") / col("length")).alias("share"),
            ceil(col("size") / edges_per_salt).alias(f"{node}_salts"),
            ceil(col("classes") / edges_per_salt).alias(f"{via}_salts"),
        ),
        among_nodes=count_if(col(f"{node}_salts") > 1) > 0,
        among_vias=count_if(col(f"{via}_salts") > 1) > 0,
    )
    forward = _CachedEdges(transitions, node, via, has_hubs["among_nodes"])
    reverse = _CachedEdges(transitions, via, node, has_hubs["among_vias"])
    try:
        # Populate the caches first: Spark can only plan with a cache's partitioning once it is materialised.
        run_in_parallel(edges.sparkSession, forward.edges.count, reverse.edges.count)
        scores = (
            transitions.select(node, f"{node}_salts")
            .distinct()
            .withColumn("value", lit(1 / n_nodes))
        )
        checkpoint = scores
        for iteration in range(1, n_iterations + 1):
            via_scores = forward.pass_on(scores, col("value") * col("share"))
            node_scores = reverse.pass_on(via_scores, col("value"))
            scores = node_scores.withColumn(
                "value", (1 - damping) / n_nodes + damping * col("value")
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == n_iterations:
                scores = materialise(scores)
                release(checkpoint)
                checkpoint = scores
    finally:
        forward.edges.unpersist()
        reverse.edges.unpersist()
    scores = scores.select(
        col(node).alias("representative"), col("value").alias("score")
    )
    return lookup_join(classes, scores, "representative").select(
        node, "score", col("size").alias("degree")
    )
