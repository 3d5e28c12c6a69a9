"""Exact nearest-neighbor search over a codebook using a geometric near-neighbor access tree (Brin, 1995).

Each node has a few *split points*, and every other entry is assigned to the subtree of its nearest one. The node
stores the range of distances from each split point to each subtree. Given the distance from a query to one split
point, the triangle inequality then prunes every subtree whose range is too far away.

Squared distances are integers. Square roots are rounded so that ranges and radii only widen, and a subtree is pruned
only if it is strictly farther than the best match. Entries tied with the best are therefore always compared exactly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DEGREE = 4
# Squared distances must stay below this limit so that squaring their rounded roots cannot overflow int64.
MAX_SQUARED_DISTANCE = 2**62


def sqrt_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor and ceiling of each integer's square root."""
    low = np.sqrt(values).astype(np.int64)
    low -= low * low > values
    low += (low + 1) * (low + 1) <= values
    return low, low + (low * low < values)


def _squared_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = points - point
    return np.einsum("ij,ij->i", diffs, diffs)


class NearestNeighbors(NamedTuple):
    """Per-query results: the nearest ``entry``, its squared distance and the number of entries ``compared``."""

    entry: np.ndarray
    squared_distance: np.ndarray
    compared: np.ndarray


@dataclass(frozen=True)
class Gnat:
    """Tree node. ``low[i, j]`` and ``high[i, j]`` bound distances from split point i to split point j and its subtree."""

    numbers: np.ndarray
    split_points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    subtrees: dict[int, "Gnat"]

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        degree: int = DEGREE,
        entry_ids: np.ndarray | None = None,
    ) -> "Gnat":
        """Build a tree over the rows of an integer matrix, choosing split points by farthest-first traversal."""
        entry_ids = np.arange(len(entries)) if entry_ids is None else entry_ids
        split_indices = [0]
        sq_distances = [_squared_distances(entries, entries[0])]
        while len(split_indices) < min(degree, len(entries)):
            min_sq_distances = np.min(sq_distances, axis=0)
            min_sq_distances[split_indices] = -1
            split_indices.append(int(min_sq_distances.argmax()))
            sq_distances.append(_squared_distances(entries, entries[split_indices[-1]]))
        assignments = np.argmin(sq_distances, axis=0)
        assignments[split_indices] = branches = np.arange(len(split_indices))
        dist_floor, dist_ceil = sqrt_bounds(np.array(sq_distances))
        low = np.column_stack(
            [dist_floor[:, assignments == branch].min(axis=1) for branch in branches]
        )
        high = np.column_stack(
            [dist_ceil[:, assignments == branch].max(axis=1) for branch in branches]
        )
        assignments[split_indices] = -1
        subtrees = {
            branch: cls.build(
                entries[assignments == branch], degree, entry_ids[assignments == branch]
            )
            for branch in np.unique(assignments[assignments >= 0]).tolist()
        }
        return cls(
            entry_ids[split_indices], entries[split_indices], low, high, subtrees
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbors:
        """Find the nearest entry for every row of an integer matrix in one batch. Ties go to the lowest entry id."""
        entry, compared = np.zeros((2, len(queries)), np.int64)
        best = NearestNeighbors(
            entry, np.full(len(queries), MAX_SQUARED_DISTANCE), compared
        )
        self._search(queries, np.arange(len(queries)), best)
        return best

    def _search(
        self, queries: np.ndarray, rows: np.ndarray, best: NearestNeighbors
    ) -> None:
        # Lower bound on the distance from each query to any entry in each branch of this node.
        lower_bounds = np.zeros((len(self.numbers), len(rows)), np.int64)

        def find_unpruned(branch: int) -> np.ndarray:
            return np.flatnonzero(
                lower_bounds[branch] ** 2 <= best.squared_distance[rows]
            )

        for branch, (entry_id, split_point) in enumerate(
            zip(self.numbers, self.split_points)
        ):
            positions = find_unpruned(branch)
            active_rows = rows[positions]
            sq_distances = _squared_distances(queries[active_rows], split_point)
            best_sq_distances = best.squared_distance[active_rows]
            is_better = (sq_distances < best_sq_distances) | (
                (sq_distances == best_sq_distances)
                & (entry_id < best.entry[active_rows])
            )
            (
                best.entry[active_rows[is_better]],
                best.squared_distance[active_rows[is_better]],
            ) = (entry_id, sq_distances[is_better])
            best.compared[active_rows] += 1
            dist_floor, dist_ceil = sqrt_bounds(sq_distances)
            new_bounds = np.maximum(
                dist_floor - self.high[branch, :, None],
                self.low[branch, :, None] - dist_ceil,
            )
            lower_bounds[:, positions] = np.maximum(
                lower_bounds[:, positions], new_bounds
            )
        for branch, subtree in self.subtrees.items():
            if len(positions := find_unpruned(branch)):
                subtree._search(queries, rows[positions], best)
