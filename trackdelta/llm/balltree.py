"""A ball tree over one shard of sparse integer vectors, for exact inner-product search (Ram and Gray, 2012).

The score of any vector in a node is at most the centroid's score plus the query norm times the radius. That bound is
loose in thousands of dimensions, where most of the radius is orthogonal to the query, so each node also stores a radius
per dimension and the tighter bound is used. Centroids are integers and radii are rounded up, so rounding can never
prune a top-k result.
"""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 16

# Well above the relative error of a sum of squares in double precision.
_TOLERANCE = 1e-9
_NO_AXIS = np.iinfo(np.int32).max

Hit = tuple[int, int]
"""A ``(score, -vector_id)`` pair, so that better hits compare greater."""


class BallNode(NamedTuple):
    ids: list[int]
    """The ids of the node's vectors, in ascending order."""
    axes: np.ndarray
    """The dimensions in which any vector is non-zero, in ascending order, plus a sentinel that matches no query."""
    outline: np.ndarray
    """For each dimension, the centroid coordinate and the maximum offset of any vector above it."""
    radius: int
    halves: tuple[BallNode, ...]
    vectors: np.ndarray | None
    """For a leaf, a dense matrix with one column per vector."""


def build_tree(
    ids: list[int],
    rows: np.ndarray,
    dims: np.ndarray,
    values: np.ndarray,
    leaf_size: int = LEAF_SIZE,
) -> BallNode:
    """Build a tree where vector ``ids[rows[i]]`` has ``values[i]`` at ``dims[i]``. Ids and dims must be ascending."""
    is_dim_start = np.diff(dims, prepend=-1) > 0
    dim_starts = np.flatnonzero(is_dim_start)
    columns = np.cumsum(is_dim_start) - 1
    dim_stats = np.zeros((len(dim_starts) + 1, 2), np.int64)
    dim_stats[:-1, 0] = np.add.reduceat(values, dim_starts) // len(ids)
    dim_stats[:-1, 1] = np.maximum.reduceat(values, dim_starts) - dim_stats[:-1, 0]
    float_values = values.astype(np.float64)
    squared_norms = np.bincount(rows, float_values * float_values, len(ids))

    def squared_distances(point: np.ndarray) -> np.ndarray:
        return (
            squared_norms
            - 2 * np.bincount(rows, float_values * point[columns], len(ids))
            + point @ point
        )

    def distances_from_farthest(distances: np.ndarray) -> np.ndarray:
        entries = np.flatnonzero(rows == distances.argmax())
        return squared_distances(
            np.bincount(columns[entries], float_values[entries], len(dim_stats))
        )

    centroid_distances = squared_distances(dim_stats[:, 0].astype(np.float64))
    radius = (
        math.isqrt(
            math.ceil(
                max(centroid_distances.max(), 0) + _TOLERANCE * squared_norms.max()
            )
        )
        + 1
    )
    node = BallNode(
        ids, np.append(dims[dim_starts], _NO_AXIS), dim_stats, radius, (), None
    )
    if len(ids) <= leaf_size:
        vectors = np.zeros((len(dim_stats), len(ids)), np.int64)
        vectors[columns, rows] = values
        return node._replace(vectors=vectors)

    def build_child(is_member: np.ndarray) -> BallNode:
        entries = np.flatnonzero(is_member[rows])
        child_ids = [ids[row] for row in np.flatnonzero(is_member)]
        return build_tree(
            child_ids,
            (np.cumsum(is_member) - 1)[rows[entries]],
            dims[entries],
            values[entries],
            leaf_size,
        )

    # Split at the median along the line between two distant pivot vectors.
    pivot_distances = distances_from_farthest(centroid_distances)
    is_left = (pivot_distances - distances_from_farthest(pivot_distances)).argsort(
        kind="stable"
    ).argsort() < len(ids) // 2
    return node._replace(halves=(build_child(is_left), build_child(~is_left)))


def search(
    tree: BallNode, dims: np.ndarray, values: np.ndarray, hits: list[Hit], k: int
) -> int:
    """Update the heap ``hits`` with the query's top ``k`` positive scores, and return the number of vectors scored.

    The query's ``values`` must be positive. Nodes are visited best-first by upper bound, until none can beat the worst
    hit.
    """
    frontier, tiebreaker, n_scored = [], count(), 0

    def can_enter_top_k(score: int, vector_id: int) -> bool:
        return score > 0 and (len(hits) < k or (score, -vector_id) > hits[0])

    def enqueue_or_prune(node: BallNode) -> None:
        positions = node.axes.searchsorted(dims)
        masked_query = values * (node.axes[positions] == dims)
        centroid_score, per_dim_margin = (
            masked_query @ node.outline.take(positions, axis=0)
        ).tolist()
        upper_bound = centroid_score + min(
            per_dim_margin, (math.isqrt(masked_query @ masked_query) + 1) * node.radius
        )
        if can_enter_top_k(upper_bound, node.ids[0]):
            heapq.heappush(
                frontier,
                (
                    -upper_bound,
                    node.ids[0],
                    next(tiebreaker),
                    node,
                    positions,
                    masked_query,
                ),
            )

    enqueue_or_prune(tree)
    while frontier and can_enter_top_k(-frontier[0][0], frontier[0][1]):
        *_, node, positions, masked_query = heapq.heappop(frontier)
        for child in node.halves:
            enqueue_or_prune(child)
        if node.vectors is not None:
            n_scored += len(node.ids)
            for score, vector_id in zip(
                (masked_query @ node.vectors.take(positions, axis=0)).tolist(), node.ids
            ):
                if can_enter_top_k(score, vector_id):
                    (heapq.heappush if len(hits) < k else heapq.heapreplace)(
                        hits, (score, -vector_id)
                    )
    return n_scored
