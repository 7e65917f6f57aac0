"""Balanced spatial partitioning with a k-d tree, used both across tasks and within a task."""

from dataclasses import dataclass

import numpy as np

from statloom.functions.arrow import concatenated_ranges

POINTS_PER_LOCAL_CELL = 16
QUERY_BATCH_SIZE = 2048
# Search radii are scaled by this factor so that ties are never missed due to floating-point error.
DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaf cells cover the entire space. Node 0 is the root; ``child`` is 0 for leaves."""

    child: np.ndarray
    axis: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Split distinct points at the median of their widest axis until no leaf holds more than ``leaf_size``."""
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(points, -unbounded, unbounded)]
        splits = []
        for node_points, low, high in nodes:
            if len(node_points) <= leaf_size:
                splits.append((0, 0))
                continue
            axis = int(np.ptp(node_points, axis=0).argmax())
            values = node_points[:, axis]
            pivot = min(
                np.partition(values, len(values) // 2)[len(values) // 2],
                values[values < values.max()].max(),
            )
            is_split_axis = np.arange(len(low)) == axis
            splits.append((len(nodes), axis))
            nodes.append(
                (
                    node_points[values <= pivot],
                    low,
                    np.where(is_split_axis, pivot, high),
                )
            )
            nodes.append(
                (node_points[values > pivot], np.where(is_split_axis, pivot, low), high)
            )
        child, axis = np.array(splits).T
        return cls(
            child,
            axis,
            np.array([node[1] for node in nodes]),
            np.array([node[2] for node in nodes]),
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(rows := np.flatnonzero(self.child[nodes])):
            left = self.child[nodes[rows]]
            axis = self.axis[nodes[rows]]
            nodes[rows] = left + (points[rows, axis] > self.high[left, axis])
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(row, leaf)`` pairs, sorted by row, where the leaf intersects the point's search radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matches = []
        while len(rows):
            is_internal = self.child[nodes] > 0
            matches.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            rows = np.repeat(rows[is_internal], 2)
            nodes = (self.child[nodes[is_internal], None] + [0, 1]).ravel()
            coords = points[rows]
            in_range = (
                _euclidean_norms(
                    coords - np.clip(coords, self.low[nodes], self.high[nodes])
                )
                <= radii[rows] * DISTANCE_TOLERANCE_FACTOR
            )
            rows, nodes = rows[in_range], nodes[in_range]
        rows, leaves = np.concatenate(matches, axis=1)
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]


def find_nearest_points(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each query's nearest neighbour, breaking ties by lowest index.

    A query with no point within its search radius gets index -1 and that radius as its distance.
    """
    tree = Cells.fit(points, POINTS_PER_LOCAL_CELL)
    leaf_ids = tree.locate(points)
    indices_by_leaf = np.argsort(leaf_ids, kind="stable")
    leaf_offsets = np.searchsorted(
        leaf_ids[indices_by_leaf], np.arange(len(tree.child) + 1)
    )
    best_indices = np.full(len(queries), len(points))
    best_distances = radii.copy()

    def search_leaves(
        rows: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update each row's best distance from the leaves' points and return the ``(row, point)`` pairs matching it."""
        candidates = indices_by_leaf[
            concatenated_ranges(leaf_offsets[leaves], leaf_offsets[leaves + 1])
        ]
        rows = np.repeat(rows, leaf_offsets[leaves + 1] - leaf_offsets[leaves])
        distances = _euclidean_norms(queries[rows] - points[candidates])
        np.minimum.at(best_distances, rows, distances)
        is_nearest = distances == best_distances[rows]
        return rows[is_nearest], candidates[is_nearest]

    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
        search_leaves(batch, tree.locate(queries[batch]))
        rows, leaves = tree.within(queries[batch], best_distances[batch])
        np.minimum.at(best_indices, *search_leaves(batch[rows], leaves))
    return np.where(best_indices < len(points), best_indices, -1), best_distances


def _euclidean_norms(differences: np.ndarray) -> np.ndarray:
    """Return each row's Euclidean norm, summing the squares in column order to match a SQL expression."""
    return np.sqrt(sum(np.square(differences).T))
