"""Distributed training of many exact Gini trees at once on Spark, following Panda et al. (2009).

Training has two phases. Large nodes are split without shuffling their rows: each task counts classes per
feature value, Spark aggregates the counts, and the best split is chosen from the sums. Each pass adds one level
to every tree. Nodes of at most ``BRANCH_ROWS`` rows would need many more passes for little work, so the subtree
below each one (a *branch*) is trained in a single task. The task receives its rows through one shuffle or, when
many trees share a materialized sample of bounded size, filters them from that sample.

MLlib's trees are not suitable here: they bin the features, have no minimum size for splitting a node, do not
expose out-of-bag rows, and require a separate fit for each fold and hyperparameter setting.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrove.cluster import run_concurrently, materialize, get_shuffle_partitions
from tallygrove.models.nodes import (
    NODE_SCHEMA,
    OPEN,
    Block,
    Nodes,
    make_empty_tree,
    concatenate,
    route_rows,
    build_router,
    split_by_tree,
    take,
    to_numpy,
)
from tallygrove.models.splitting import (
    MAX_DEPTH,
    Histogram,
    StoppingCriteria,
    Sample,
    Tally,
    TreePlan,
    finish_branch,
    iter_node_batches,
    assign_slots,
    split_nodes,
    branch_split_offset,
)
from tallygrove.models.stored_blocks import read_blocks, store_blocks
from tallygrove.operators.columns import union_all

BRANCH_ROWS = 250_000
MAX_TOP_NODES = 2_000_000
# Each task that trains branches from a materialized sample scans all of it and adds a step to the query plan.
MAX_SAMPLE_READERS = 128
LINKED_NODE_SCHEMA = "tree int, node long, feature int, threshold double, decrease double, left_child long, choice int"

# Sentinel feature index for the histogram cell that holds a node's class totals.
_TOTALS = -1
_NODE_BATCH_SIZE = 256
_TOP_TREE_BATCH_SIZE = 1000
_SPLITS_PER_TASK = 32
_PACK_SCHEMA = "tree long, node long, row_type string, rows binary"


def grow_trees(
    examples: DataFrame,
    num_classes: int,
    plans: Mapping[int, TreePlan],
    criteria: StoppingCriteria,
    branch_rows: int = BRANCH_ROWS,
) -> DataFrame:
    """Train the planned trees and return their nodes. A tree with an empty sample has no nodes.

    ``examples`` has the columns ``(key, fold, label, features)`` and is read once. The result does not depend on its
    partitioning or on ``branch_rows``. Only the top tree (the *crown*), from the root down to the branch roots, is
    collected and broadcast: at most two nodes per level for every ``branch_rows`` rows of a tree. Raises
    ``ValueError`` if the top trees could exceed ``MAX_TOP_NODES`` nodes in total.
    """
    spark = examples.sparkSession
    if not num_classes:
        return spark.createDataFrame([], NODE_SCHEMA)
    growth = _Growth(dict(plans), criteria, num_classes)
    blocks_df = store_blocks(examples)
    top_nodes = growth.grow_crown(blocks_df, branch_rows)
    is_branch_root = _is_open(top_nodes)
    finalized_df = spark.createDataFrame(
        top_nodes.filter(~is_branch_root).combine_chunks(), NODE_SCHEMA
    )
    if not is_branch_root.any():
        return finalized_df
    target_tasks = (
        spark.sparkContext.defaultParallelism
        + int(_node_row_counts(top_nodes)[is_branch_root].sum()) // branch_rows
    )
    num_tasks = min(get_shuffle_partitions(spark), target_tasks)
    return finalized_df.unionByName(
        growth.finish_branches(
            blocks_df, _broadcast_routes(spark, top_nodes, is_branch_root), num_tasks
        )
    )


def grow_on_sample(
    sample: DataFrame,
    num_classes: int,
    tree_batches: Sequence[Mapping[int, TreePlan]],
    min_leaf: int,
    branch_rows: int,
) -> list[DataFrame]:
    """Train trees of any depth on a shared, bounded sample and return each batch's materialized nodes.

    Nodes use ``LINKED_NODE_SCHEMA``: the root is node 1, and a right child's ID is its sibling's plus one. Top trees
    are trained as in ``grow_trees``, so only class counts are shuffled and only nodes are collected. They are small,
    so many batches share each pass over ``sample``, which comes from ``store_blocks``.
    """
    spark = sample.sparkSession
    criteria = StoppingCriteria(None, 2 * min_leaf, min_leaf)
    node_dfs = []
    if not num_classes or not tree_batches:
        return [spark.createDataFrame([], LINKED_NODE_SCHEMA) for _ in tree_batches]
    for batch_group in batched(
        tree_batches, max(1, _TOP_TREE_BATCH_SIZE // len(tree_batches[0]))
    ):
        plans = {tree: plan for batch in batch_group for tree, plan in batch.items()}
        top_nodes = _Growth(plans, criteria, num_classes).grow_crown(
            sample, branch_rows
        )
        jobs = [
            partial(
                _finish_tree_batch,
                sample,
                _Growth(dict(batch), criteria, num_classes),
                top_nodes,
            )
            for batch in batch_group
        ]
        node_dfs += run_concurrently(spark, *jobs)
    return node_dfs


def _finish_tree_batch(
    sample: DataFrame, growth: "_Growth", crowns: pa.Table
) -> DataFrame:
    spark = sample.sparkSession
    top_nodes = crowns.filter(np.isin(to_numpy(crowns["tree"]), list(growth.plans)))
    if not len(top_nodes):
        return spark.createDataFrame([], LINKED_NODE_SCHEMA)
    is_branch_root = _is_open(top_nodes)
    finalized_nodes = (
        _to_linked_nodes(top_nodes, 2 * to_numpy(top_nodes["node"]))
        .filter(~is_branch_root)
        .combine_chunks()
    )
    routes = _broadcast_routes(spark, top_nodes, is_branch_root)
    size_order = np.flatnonzero(is_branch_root)[
        np.argsort(_node_row_counts(top_nodes)[is_branch_root])
    ]
    branch_roots = list(
        zip(
            *(
                to_numpy(top_nodes[name])[size_order].tolist()
                for name in ("tree", "node")
            )
        )
    )
    num_readers = min(
        len(branch_roots), spark.sparkContext.defaultParallelism, MAX_SAMPLE_READERS
    )
    branch_dfs = [
        growth.finish_from_sample(sample, routes, sorted(branch_roots[i::num_readers]))
        for i in range(num_readers)
    ]
    nodes = materialize(
        union_all(
            [spark.createDataFrame(finalized_nodes, LINKED_NODE_SCHEMA), *branch_dfs]
        )
    )
    routes.destroy()
    return nodes


def _to_linked_nodes(nodes: pa.Table, left_child: np.ndarray) -> pa.Table:
    majority_class = to_numpy(nodes["counts"]).argmax(axis=1).astype(np.int32)
    return (
        nodes.drop_columns("counts")
        .append_column("left_child", [left_child])
        .append_column("choice", [majority_class])
    )


def _node_row_counts(top_nodes: pa.Table) -> np.ndarray:
    return to_numpy(top_nodes["counts"]).sum(axis=1)


def _is_open(top_nodes: pa.Table) -> np.ndarray:
    return to_numpy(top_nodes["feature"]) == OPEN


def _broadcast_routes(
    spark: SparkSession, top_nodes: pa.Table, target_mask: np.ndarray
) -> Broadcast:
    """Broadcast each tree's target nodes and a router that maps a row to its index among them, or -1."""
    routes = {}
    for tree, nodes in split_by_tree(
        top_nodes.append_column("wanted", pa.array(target_mask))
    ).items():
        if (is_target := nodes["wanted"]).any():
            slots = assign_slots(is_target).astype(np.int32)
            routes[tree] = nodes["node"][is_target], build_router(
                nodes["feature"], nodes["threshold"], slots
            )
    return spark.sparkContext.broadcast(routes)


@dataclass(frozen=True)
class _Growth:
    """Tree training steps. Each takes its examples as a DataFrame from ``store_blocks``."""

    plans: dict[int, TreePlan]
    limits: StoppingCriteria
    classes: int

    def grow_crown(self, examples: DataFrame, branch_rows: int) -> pa.Table:
        """Split the roots and all large nodes, level by level. The nodes left open are the branch roots."""
        spark = examples.sparkSession
        top_nodes = pa.concat_tables(
            make_empty_tree(OPEN, self.classes).to_arrow(tree) for tree in self.plans
        ).combine_chunks()
        needs_split = np.ones(len(top_nodes), bool)
        while needs_split.any():
            if len(top_nodes) + 2 * needs_split.sum() > MAX_TOP_NODES:
                raise ValueError(
                    f"over {MAX_TOP_NODES:,} large nodes: raise branch_rows or limit the depth"
                )
            routes = _broadcast_routes(spark, top_nodes, needs_split)
            # These stages are CPU-heavy on little data, so set the partition count instead of letting Spark pick by size.
            num_tasks = min(
                get_shuffle_partitions(spark),
                int(needs_split.sum()) // _SPLITS_PER_TASK + 1,
            )
            level_df = self.split_level(examples, routes, num_tasks)
            top_nodes = pa.concat_tables(
                [
                    top_nodes.filter(~needs_split),
                    level_df.toArrow().cast(top_nodes.schema),
                ]
            )
            routes.destroy()
            needs_split = (
                _is_open(top_nodes)
                & (_node_row_counts(top_nodes) > branch_rows)
                & (to_numpy(top_nodes["node"]) < 2**MAX_DEPTH)
            )
        return top_nodes

    def split_level(
        self, examples: DataFrame, routes: Broadcast, num_tasks: int
    ) -> DataFrame:
        """Split the target nodes using class counts aggregated across tasks. Return them and their children."""
        keys = ["tree", "node", "feature", "value"]
        class_columns = [f"class_{class_index}" for class_index in range(self.classes)]

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, nodes, histogram in self._histograms(batches, routes):
                nonempty_slots = np.flatnonzero(histogram.totals.any(axis=0))
                node = nodes.take(np.append(nonempty_slots, histogram.slot))
                feature = np.append(
                    np.full(len(nonempty_slots), _TOTALS), histogram.feature
                )
                value = np.append(np.zeros_like(nonempty_slots), histogram.value)
                counts = np.hstack(
                    [histogram.totals.take(nonempty_slots, axis=1), histogram.counts]
                ).astype(np.int64)
                yield pa.record_batch(
                    [np.full_like(node, tree), node, feature, value, *counts],
                    keys + class_columns,
                )

        def choose_split(key: tuple, node_counts: pa.Table) -> pa.Table:
            tree, node = (part.as_py() for part in key)
            cells = node_counts.sort_by(
                [("feature", "ascending"), ("value", "ascending")]
            )
            feature = to_numpy(cells["feature"])[1:]
            value = to_numpy(cells["value"])[1:]
            counts = np.array([to_numpy(cells[name]) for name in class_columns], float)
            histogram = Histogram(
                np.zeros_like(feature), feature, value, counts[:, 1:], counts[:, :1]
            )
            return concatenate(
                Nodes, split_nodes(np.array([node]), histogram, self.limits, node - 1)
            ).to_arrow(tree)

        partial_counts_df = examples.mapInArrow(
            compute_partial_counts,
            ", ".join(f"{name} long" for name in keys + class_columns),
        )
        counts_df = partial_counts_df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in class_columns]
        )
        counts_by_node = counts_df.repartition(num_tasks, "tree", "node").groupBy(
            "tree", "node"
        )
        return counts_by_node.applyInArrow(choose_split, NODE_SCHEMA)

    def finish_branches(
        self, examples: DataFrame, routes: Broadcast, num_tasks: int
    ) -> DataFrame:
        """Shuffle each target node's rows to a single task and train its subtree there."""

        def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return starmap(_pack_sample, self._samples(batches, routes))

        def train_branch(key: tuple, packed_rows: pa.Table) -> pa.Table:
            tree, node = (part.as_py() for part in key)
            return finish_branch(
                node,
                _unpack_sample(packed_rows),
                self.plans[tree],
                self.limits,
                self.classes,
            ).to_arrow(tree)

        packed_df = examples.mapInArrow(pack_rows, _PACK_SCHEMA).repartition(
            num_tasks, "tree", "node"
        )
        return packed_df.groupBy("tree", "node").applyInArrow(train_branch, NODE_SCHEMA)

    def finish_from_sample(
        self,
        sample: DataFrame,
        routes: Broadcast,
        branch_roots: Sequence[tuple[int, int]],
    ) -> DataFrame:
        """Read the materialized sample in a single task and train the subtree of each given ``(tree, node)``."""

        def train_branches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = concatenate(Block, read_blocks(batches))
            for tree, roots_in_tree in groupby(branch_roots, itemgetter(0)):
                (nodes, tree_router), plan = routes.value[tree], self.plans[tree]
                weights = plan.weights(rows)
                in_bag = take(
                    Sample(rows.features, rows.label, weights), np.flatnonzero(weights)
                )
                slots = route_rows(tree_router, in_bag.features)
                for _, root in roots_in_tree:
                    branch_sample = take(
                        in_bag, np.flatnonzero(slots == np.searchsorted(nodes, root))
                    )
                    branch = finish_branch(
                        root, branch_sample, plan, self.limits, self.classes
                    )
                    left_child = 2 * (
                        branch_split_offset(root) + np.cumsum(branch.feature >= 0)
                    )
                    yield from _to_linked_nodes(
                        branch.to_arrow(tree), left_child
                    ).to_batches()

        return sample.coalesce(1).mapInArrow(train_branches, LINKED_NODE_SCHEMA)

    def _histograms(
        self, batches: Iterator[pa.RecordBatch], routes: Broadcast
    ) -> Iterator[tuple[int, np.ndarray, Histogram]]:
        """Yield batches of target nodes with class counts, per block and tree. Each block is indexed only once."""
        for block in read_blocks(batches):
            base_tally = Tally(
                Sample(block.features, block.label, np.ones_like(block.label)),
                self.classes,
            )
            for tree, (nodes, tree_router) in routes.value.items():
                weights = self.plans[tree].weights(block)
                tally = base_tally.reweighted(weights)
                in_bag = np.flatnonzero(weights)
                slots = np.full(len(weights), -1)
                slots[in_bag] = route_rows(
                    tree_router, block.features.take(in_bag, axis=0)
                )
                for start in range(0, len(nodes), _NODE_BATCH_SIZE):
                    node_batch = nodes[start : start + _NODE_BATCH_SIZE]
                    if (
                        in_batch := (slots >= start) & (slots < start + len(node_batch))
                    ).any():
                        candidate_features = self.plans[tree].tried(
                            node_batch, block.features.shape[1]
                        )
                        yield tree, node_batch, tally.histogram(
                            np.where(in_batch, slots - start, -1), candidate_features
                        )

    def _samples(
        self, batches: Iterator[pa.RecordBatch], routes: Broadcast
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, Sample]]:
        """Yield batches of target nodes with the sampled rows routed to them and their slots, per block and tree."""
        for block in read_blocks(batches):
            labels = block.label.astype(np.min_scalar_type(self.classes))
            for tree, (nodes, tree_router) in routes.value.items():
                weights = self.plans[tree].weights(block)
                sample = take(
                    Sample(block.features, labels, weights), np.flatnonzero(weights)
                )
                slots = route_rows(tree_router, sample.features)
                for node_batch in iter_node_batches(
                    nodes, slots, sample, _NODE_BATCH_SIZE
                ):
                    yield tree, *node_batch


def _pack_sample(
    tree: int, nodes: np.ndarray, slots: np.ndarray, sample: Sample
) -> pa.RecordBatch:
    """Serialize each node's rows into one binary shuffle record, a fraction of their size as Spark rows."""
    matrix = np.column_stack(sample).take(
        np.argsort(slots.astype(np.uint16), kind="stable"), axis=0
    )
    row_counts = np.bincount(slots)
    nonempty_slots = np.flatnonzero(row_counts)
    offsets = np.cumulative_sum(
        row_counts[nonempty_slots] * matrix[0].nbytes,
        dtype=np.int32,
        include_initial=True,
    )
    return pa.record_batch(
        {
            "tree": np.full(len(nonempty_slots), tree),
            "node": nodes[nonempty_slots],
            "row_type": [f"({matrix.shape[1]},){matrix.dtype.str}"]
            * len(nonempty_slots),
            "rows": pa.Array.from_buffers(
                pa.binary(),
                len(nonempty_slots),
                [None, pa.py_buffer(offsets), pa.py_buffer(matrix)],
            ),
        }
    )


def _unpack_sample(packed_rows: pa.Table) -> Sample:
    matrix = np.concatenate(
        list(
            map(
                np.frombuffer,
                packed_rows["rows"].to_pylist(),
                packed_rows["row_type"].to_pylist(),
            )
        )
    )
    return Sample(matrix[:, :-2].copy(), matrix[:, -2].copy(), matrix[:, -1].copy())
