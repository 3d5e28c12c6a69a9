"""Cost-complexity pruning (Breiman et al. 1984).

A subtree's cost is its misclassification count plus a penalty per leaf. The penalty is the *complexity* times the
root's misclassification count. Pruning runs bottom-up, and a node keeps its children only if that lowers the cost.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    arrays_zip,
    call_function,
    col,
    length,
    lit,
    posexplode,
)

from tallygrove.functions.literals import lookup_by_index
from tallygrove.models.nodes import LEAF, Nodes, take, to_list_array, to_numpy

COST_TOLERANCE = 1e-9

# A materialized tree is pruned in bands that start at these depths, so no task processes more than 2**16 nodes.
_BANDS = (15, 0)


class Pruning(NamedTuple):
    max_depth: int
    log10_complexity: float


def node_depth(node: Column) -> Column:
    return length(F.bin(node)) - 1


def node_row_count(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def _update_min_cost_subtrees(
    node: np.ndarray,
    leaves: np.ndarray,
    errors: np.ndarray,
    settings: Sequence[Pruning],
    root_errors: int,
) -> None:
    """Update ``leaves`` and ``errors`` in place. Both have a row per sorted node and a column per setting."""
    max_depth, log10_complexity = np.array(settings).T
    leaf_penalty = 10.0**log10_complexity * root_errors
    left_child = np.flatnonzero((node % 2 == 0) & (node > node[0]))
    parent = np.searchsorted(node, node[left_child] // 2)
    parent_depth = np.frexp(node[parent])[1] - 1
    for depth in np.unique(parent_depth)[::-1]:
        splits = parent[parent_depth == depth]
        left = left_child[parent_depth == depth]
        subtree_leaves = leaves[left] + leaves[left + 1]
        subtree_errors = errors[left] + errors[left + 1]
        keep_split = (depth < max_depth) & (
            errors[splits] - subtree_errors
            > leaf_penalty * (subtree_leaves - 1) + COST_TOLERANCE
        )
        leaves[splits], errors[splits] = np.where(
            keep_split, subtree_leaves, 1
        ), np.where(keep_split, subtree_errors, errors[splits])


def prune(tree: Nodes, settings: Sequence[Pruning]) -> list[Nodes]:
    """Return the minimum-cost subtree of a collected tree for each setting, preferring fewer leaves on ties."""
    node_errors = tree.counts.sum(axis=1) - tree.counts.max(axis=1)
    errors = np.repeat(node_errors[:, None], len(settings), axis=1)
    leaves = np.ones_like(errors)
    _update_min_cost_subtrees(tree.node, leaves, errors, settings, node_errors[0])

    parent = np.searchsorted(tree.node, tree.node // 2)
    is_reachable = np.ones(leaves.shape, bool)
    for depth in range(1, int(tree.node[-1]).bit_length()):
        level = slice(*np.searchsorted(tree.node, [2**depth, 2 ** (depth + 1)]))
        is_reachable[level] = is_reachable[parent[level]] & (leaves[parent[level]] > 1)
    return [
        take(
            tree._replace(
                feature=np.where(is_split, tree.feature, LEAF),
                decrease=tree.decrease * is_split,
            ),
            indices,
        )
        for is_split, indices in zip(leaves.T > 1, map(np.flatnonzero, is_reachable.T))
    ]


def pruning_path(
    nodes: DataFrame, root_errors: int, settings: Sequence[Pruning]
) -> DataFrame:
    """Return ``(max_depth, log10_complexity, leaves, errors)`` per setting for a single tree of any size."""

    def compute_band_root_costs(band: pa.Table) -> pa.Table:
        sorted_nodes = band.sort_by("node")
        node, leaves, errors = (
            to_numpy(sorted_nodes[name]).copy() for name in ("node", "leaves", "errors")
        )
        _update_min_cost_subtrees(node, leaves, errors, settings, root_errors)
        root_costs = {
            "leaves": to_list_array(leaves[:1], np.int64),
            "errors": to_list_array(errors[:1], np.int64),
        }
        return pa.table({"node": node[:1], **root_costs})

    counts = col("counts")
    depth = node_depth(col("node"))
    costs_df = nodes.select(
        "node",
        array_repeat(lit(1).cast("long"), len(settings)).alias("leaves"),
        array_repeat(node_row_count(counts) - array_max(counts), len(settings)).alias(
            "errors"
        ),
    )
    for start_depth in _BANDS:
        ancestor = call_function("shiftright", col("node"), depth - start_depth)
        bands = (
            costs_df.filter(depth >= start_depth)
            .withColumn("top", ancestor)
            .groupBy("top")
        )
        roots_df = bands.applyInArrow(
            compute_band_root_costs, "node long, leaves array<long>, errors array<long>"
        )
        costs_df = costs_df.filter(depth < start_depth).unionByName(roots_df)
    setting_index = col("setting")
    return costs_df.select(
        posexplode(arrays_zip("leaves", "errors")).alias("setting", "subtree")
    ).select(
        lookup_by_index(
            [setting.max_depth for setting in settings], setting_index, "int"
        ).alias("max_depth"),
        lookup_by_index(
            [setting.log10_complexity for setting in settings], setting_index, "double"
        ).alias("log10_complexity"),
        "subtree.*",
    )
