"""NumPy representations of trees and examples within a task, and their conversion to and from Arrow.

Node IDs follow binary heap order: the root is 1, and node ``k`` routes a row to ``2k`` if its feature is at
most the threshold and to ``2k + 1`` otherwise. A tree is a list of nodes sorted by ID. Heap IDs would overflow
in branches with no depth limit, so there ``2k`` and ``2k + 1`` are assigned to the children of the k-th split.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sentinel feature indices for a leaf and for a node that has not been evaluated yet.
LEAF = -1
OPEN = -2

NODE_SCHEMA = "tree int, node long, feature int, threshold double, decrease double, counts array<long>"

_BLOCK_ROWS = 100_000
# Filtering out rows that have reached a leaf costs as much as a traversal step, so do it only after this many steps.
_STEPS_PER_PASS = 4


class Nodes(NamedTuple):
    """Nodes of one tree. ``decrease`` is the row count times the Gini gain, and ``counts`` has a column per class."""

    node: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    decrease: np.ndarray
    counts: np.ndarray

    def to_arrow(self, tree: int) -> pa.Table:
        columns = self._replace(
            feature=self.feature.astype(np.int32),
            counts=to_list_array(self.counts, np.int64),
        )
        return pa.table(
            {"tree": np.full(len(self.node), tree, np.int32), **columns._asdict()}
        )


def make_empty_tree(state: int, num_classes: int = 1) -> Nodes:
    """Return a root-only tree with zero class counts."""
    return Nodes(
        np.array([1]),
        np.array([state]),
        np.zeros(1),
        np.zeros(1),
        np.zeros((1, num_classes)),
    )


class Block(NamedTuple):
    """A batch of examples, with one row of ``features`` per example."""

    key: np.ndarray
    fold: np.ndarray
    label: np.ndarray
    features: np.ndarray


def take[T: tuple](columns: T, indices: np.ndarray) -> T:
    """Select the given rows from every array in a named tuple."""
    return type(columns)(*(column.take(indices, axis=0) for column in columns))


def concatenate[T: tuple](tuple_type: type[T], parts: Iterable[tuple]) -> T:
    return tuple_type(*map(np.concatenate, zip(*parts)))


def to_list_array(matrix: np.ndarray, dtype: type) -> pa.ListArray:
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_columns,
        matrix.astype(dtype).ravel(),
    )


def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. A column of equal-length lists becomes a matrix."""
    if not pa.types.is_list(column.type):
        return column.to_numpy()
    values = column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of bounded size."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < _BLOCK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        yield pa.Table.from_batches(buffered)


def to_block(examples: pa.Table) -> Block:
    """Convert examples to a ``Block``, downcasting the features to the smallest dtype that fits."""
    block = Block(*(to_numpy(examples[name]) for name in Block._fields))
    return block._replace(
        features=block.features.astype(
            np.min_scalar_type(block.features.max(initial=0))
        )
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return map(to_block, coalesce_batches(batches))


def split_by_tree(table: pa.Table) -> dict[int, dict[str, np.ndarray]]:
    """Group a node table by ``tree`` and return each tree's remaining columns, sorted by ``node``."""
    sorted_nodes = table.sort_by([("tree", "ascending"), ("node", "ascending")])
    columns = {name: to_numpy(sorted_nodes[name]) for name in sorted_nodes.column_names}
    tree_ids = columns.pop("tree")
    starts = np.flatnonzero(np.diff(tree_ids, prepend=-1))
    return {
        int(tree_ids[start]): {
            name: column[start:end] for name, column in columns.items()
        }
        for start, end in zip(starts, [*starts[1:], len(tree_ids)])
    }


def build_router(
    feature: np.ndarray,
    threshold: np.ndarray,
    node_values: np.ndarray,
    left_child: np.ndarray | None = None,
) -> tuple:
    """Build the minimal arrays needed to route each row to a leaf and look up its entry in ``node_values``."""
    is_split = feature >= 0
    if left_child is None:
        # In heap order, the children of the k-th split node are at indices 2k - 1 and 2k.
        left_child = 2 * np.cumsum(is_split) - 1
    # Features are integers, so thresholds can be safely truncated. A leaf routes every row back to itself.
    threshold = np.where(is_split, threshold.astype(np.uint32), np.iinfo(np.uint32).max)
    left_child = np.where(is_split, left_child, np.arange(len(feature)))
    return np.maximum(feature, 0).astype(np.intp), threshold, left_child, node_values


def route_rows(tree_router: tuple, features: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf value for each row of ``features``."""
    feature, threshold, left_child, node_values = tree_router
    flat_features = features.ravel()
    num_features = features.shape[1]
    row_indices = np.arange(len(features))
    current = np.zeros_like(row_indices)
    leaf_indices = np.zeros_like(row_indices)
    while len(active := np.flatnonzero(left_child.take(current) != current)):
        row_indices = row_indices.take(active)
        current = current.take(active)
        offsets = row_indices * num_features
        for _ in range(_STEPS_PER_PASS):
            current = left_child.take(current) + (
                flat_features.take(offsets + feature.take(current))
                > threshold.take(current)
            )
        leaf_indices[row_indices] = current
    return node_values.take(leaf_indices, axis=0)
