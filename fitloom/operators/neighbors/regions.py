"""Partition space into regions with similar row counts, so that a query searches only nearby regions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KDPartition:
    """A k-d tree of median splits. Node ``i`` has the children ``child[i]`` and ``child[i] + 1``.

    Each leaf is a region. ``low`` and ``high`` are a node's bounds along its split axis.
    """

    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, rows_per_region: int) -> KDPartition:
        """Split on the highest-variance axis until each leaf fits ``rows_per_region`` or has one distinct point."""
        nodes: list = [None]
        stack = [(0, points, {})]
        while stack:
            node, node_points, bounds = stack.pop()
            split = (
                _find_median_split(node_points)
                if len(node_points) > rows_per_region
                else None
            )
            if split is None:
                nodes[node] = (0, 0, 0.0, 0.0, 0.0)
                continue
            axis, threshold = split
            low, high = bounds.get(axis, (-np.inf, np.inf))
            nodes[node] = (len(nodes), axis, threshold, low, high)
            right_mask = node_points[:, axis] > threshold
            stack.append(
                (
                    len(nodes),
                    node_points[~right_mask],
                    {**bounds, axis: (low, threshold)},
                )
            )
            stack.append(
                (
                    len(nodes) + 1,
                    node_points[right_mask],
                    {**bounds, axis: (threshold, high)},
                )
            )
            nodes += [None, None]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the region that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.child[nodes])):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                points[rows, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def within_reach(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, region) pairs with squared distance at most the point's ``reach``, ordered by point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            is_internal = self.child[nodes] > 0
            matches.append((rows[~is_internal], nodes[~is_internal]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            sq_dists = sq_dists[is_internal]
            values = points[rows, self.axis[nodes]]
            split_offsets = values - self.cut[nodes]
            bound_offsets = values - np.clip(values, self.low[nodes], self.high[nodes])
            far_sq_dists = sq_dists - bound_offsets**2 + split_offsets**2
            visit_far = far_sq_dists <= reach[rows]
            near = self.child[nodes] + (split_offsets > 0)
            far = self.child[nodes] + (split_offsets <= 0)
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near, far[visit_far]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[visit_far]])
        rows, regions = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(rows, kind="stable")
        return rows[order], regions[order]


def _find_median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Find a split between two distinct values on the highest-variance axis, as near the median as ties allow."""
    axis = int((points - points[0]).var(axis=0).argmax())
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    if not len(candidates):
        return None
    index = candidates[np.abs(candidates - len(values) // 2).argmin()]
    midpoint = values[index] / 2 + values[index + 1] / 2
    return axis, float(
        midpoint if values[index] <= midpoint < values[index + 1] else values[index]
    )
