"""Connected components of similar items, where only items that share a bucket are candidate pairs.

All-pairs comparison is infeasible for a bucket with a large cluster of near-duplicates, and unnecessary, since a few
edges connect the cluster. Each member is therefore first compared only with its bucket's leader. After that, only
members of different components need comparing. The result is identical to that of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from trackdelta.llm.corpus import checkpoint_step_with_metrics
from trackdelta.operators.graph import connected_components
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.sources.scratch import materialise, materialise_with_metrics

Linker = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes two DataFrames of ``bucket``, ``node``, ``size``, ``place`` and ``label``, and returns pairs of similar nodes.

Each left row is compared with the right rows in its bucket that have a higher label, and comes first in the pair.
Rows with the same bucket and label are already connected, and pairs of connected nodes may be omitted.
"""

# Retry with new leaders, for a limited number of passes, while the remaining comparisons per member exceed this.
_LARGE_BUCKET_THRESHOLD = 1024
_LEADER_PASSES = 4

_LEADER, _LARGEST_GROUP = -1, 2**63 - 1


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's ``leader``: its highest-weight node outside its largest component."""
    priority = when(col("label") != _LARGEST_GROUP, col("weight"))
    buckets = members.groupBy("bucket").agg(
        max_by("node", priority).alias("leader"), count("*").alias("members")
    )
    leaders = buckets.filter("members > 1").select(
        "bucket", "leader", (col("members") == 2).alias("is_pair")
    )
    return materialise(
        lookup_join(members, leaders.hint("shuffle_hash"), "bucket"), dictionary=False
    )


def _link_to_leaders(members: DataFrame, linker: Linker) -> DataFrame:
    """Compare members with their leaders, re-bucketing by leader so that each pair is compared only once."""
    label = when(col("node") == col("leader"), _LEADER).otherwise(col("node"))
    rebucketed = members.withColumns(
        {"bucket": col("leader"), "place": lit(0), "label": label}
    )
    rebucketed = materialise(rebucketed.drop("is_pair").distinct(), dictionary=False)
    return linker(
        rebucketed.filter(col("label") == _LEADER),
        rebucketed.filter(col("label") != _LEADER),
    )


def _find_unresolved_members(
    members: DataFrame, components: DataFrame
) -> tuple[DataFrame, dict]:
    """Return the non-leaders of buckets that still span several components, labelled by component.

    The accompanying metrics hold their ``count`` and the number of remaining ``comparisons``.
    """
    # Most buckets hold only two members, so the comparison with the leader has already resolved them.
    followers = members.filter("node != leader AND NOT is_pair").drop(
        "leader", "is_pair"
    )
    followers = lookup_join(followers, components, "node", "left")
    followers = followers.withColumn("label", coalesce("component", "node")).drop(
        "component"
    )
    buckets = (
        followers.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .filter("largest.count < members")
    )
    in_largest = col("label") == col("largest.label")
    labelled = lookup_join(followers, buckets, "bucket").withColumn(
        "label", when(in_largest, _LARGEST_GROUP).otherwise(col("label"))
    )
    comparisons = F.sum(
        when(col("label") != _LARGEST_GROUP, col("members").cast("double"))
    )
    unresolved, metrics = materialise_with_metrics(
        labelled.drop("largest"), count=count("*"), comparisons=comparisons
    )
    return unresolved.drop("members"), metrics


def _merge_components(components: DataFrame | None, edges: DataFrame) -> DataFrame:
    edges, metrics = checkpoint_step_with_metrics(edges.toDF("node", "component"))
    if not metrics["count"]:
        return edges if components is None else components
    return connected_components(
        edges if components is None else union_by_name([components, edges])
    )


def find_bucket_components(
    postings: DataFrame, linker: Linker, crowded: int = _LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the lowest node connected to it. The lowest nodes are omitted.

    ``postings`` has one row per ``bucket`` and ``node``, both bigint. ``weight`` should be highest for the nodes most
    likely to be similar to the rest. The node's ``size`` and the posting's ``place`` are passed through to ``linker``.
    """
    members = postings.withColumn("label", col("node"))
    components = None
    for _ in range(_LEADER_PASSES):
        members = _assign_leaders(members)
        components = _merge_components(components, _link_to_leaders(members, linker))
        members, remaining = _find_unresolved_members(members, components)
        if not remaining["count"]:
            return components
        if remaining["comparisons"] <= crowded * remaining["count"]:
            break
    return _merge_components(
        components, linker(members.filter(col("label") != _LARGEST_GROUP), members)
    )
