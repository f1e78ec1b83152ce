"""A kd-tree for incremental nearest-neighbour search over low-dimensional points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def split_into_leaves(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each point's leaf id. Node ``n`` splits at the median of its widest axis into ``2n`` and ``2n + 1``."""
    leaf_ids = np.empty(len(points), np.int64)
    stack = [(1, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if len(indices) <= leaf_size:
            leaf_ids[indices] = node
            continue
        axis = np.ptp(points[indices], axis=0).argmax()
        mid = len(indices) // 2
        indices = indices[np.argpartition(points[indices, axis], mid)]
        stack += [(2 * node, indices[:mid]), (2 * node + 1, indices[mid:])]
    return leaf_ids


def box_distances(
    point: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the squared distance from ``point`` to each bounding box, or 0 for boxes that contain it."""
    deltas = np.clip(point, lower_bounds, upper_bounds) - point
    return np.einsum("ij,ij->i", deltas, deltas)


class TreePartitioner:
    """The upper levels of a kd-tree, partitioning all of space into ``n_cells`` cells that split ``sample`` evenly.

    Duplicate points cannot be separated, so there may be fewer cells. Unless the sample is empty, no cell is empty.
    """

    def __init__(self, sample: np.ndarray, n_cells: int):
        max_nodes = 2 << (n_cells - 1).bit_length()
        self._sides = np.full(max_nodes, -1)
        self._cuts = np.zeros(max_nodes)
        stack = [(1, sample, n_cells)]
        while stack:
            node, points, n_node_cells = stack.pop()
            if (
                n_node_cells == 1
                or not len(points)
                or not (widths := np.ptp(points, axis=0)).any()
            ):
                continue
            axis = widths.argmax()
            n_left_cells = n_node_cells // 2
            values = np.sort(points[:, axis])
            threshold = values[
                max(
                    len(values) * n_left_cells // n_node_cells,
                    values.searchsorted(values[0], "right"),
                )
            ]
            self._sides[node], self._cuts[node], is_left = (
                axis,
                threshold,
                points[:, axis] < threshold,
            )
            stack += [
                (2 * node, points[is_left], n_left_cells),
                (2 * node + 1, points[~is_left], n_node_cells - n_left_cells),
            ]

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the node id of the cell containing each point."""
        nodes = np.ones(len(points), np.int64)
        while len(indices := np.flatnonzero(self._sides[nodes] >= 0)):
            parents = nodes[indices]
            nodes[indices] = 2 * parents + (
                points[indices, self._sides[parents]] >= self._cuts[parents]
            )
        return nodes


class KdTree:
    """An index of the points and bounding box of each leaf produced by :func:`split_into_leaves`."""

    def __init__(self, points: np.ndarray, leaf_ids: np.ndarray):
        order = np.argsort(leaf_ids, kind="stable")
        starts = np.unique(leaf_ids[order], return_index=True)[1]
        self._points = points
        self._rows = np.split(order, starts[1:])
        self._lows = np.minimum.reduceat(points[order], starts)
        self._highs = np.maximum.reduceat(points[order], starts)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and their squared distances from ``point``, ascending within and across batches.

        Leaves are visited in order of bounding box distance, twice as many each iteration. A point is yielded once no
        unvisited leaf can contain a closer one, so a caller that stops early avoids scanning distant leaves.
        """
        leaf_distances = box_distances(point, self._lows, self._highs)
        order = np.argsort(leaf_distances)
        indices, distances, n_visited = np.zeros(0, np.int64), np.zeros(0), 0
        while n_visited < len(order):
            new_indices = np.concatenate(
                [self._rows[leaf] for leaf in order[n_visited : 2 * n_visited + 2]]
            )
            n_visited = 2 * n_visited + 2
            deltas = self._points.take(new_indices, axis=0) - point
            indices = np.concatenate([indices, new_indices])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            is_ready = distances <= (
                leaf_distances[order[n_visited]] if n_visited < len(order) else np.inf
            )
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            if len(ready):
                yield indices[ready], distances[ready]
            indices = indices[~is_ready]
            distances = distances[~is_ready]
