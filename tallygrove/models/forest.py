"""Random forests (Breiman 2001). Any number of forests can share the same training and prediction Spark jobs.

The training sample is bounded and kept as a materialized table. Each tree's bootstrap sample is a set of weights
that any task can derive from key hashes, so rows are never copied, shuffled or collected for individual trees.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    lit,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallygrove.cluster import materialize
from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.models.features import TrainingSet
from tallygrove.models.growing import grow_on_sample
from tallygrove.models.nodes import (
    Block,
    coalesce_batches,
    route_rows,
    split_by_tree,
    take,
    to_block,
    to_list_array,
    to_numpy,
)
from tallygrove.models.packed_trees import pack_tree, unpack_tree
from tallygrove.models.pruning import node_row_count
from tallygrove.models.splitting import TreePlan
from tallygrove.models.stored_blocks import store_blocks
from tallygrove.models.tree import Examples
from tallygrove.operators.columns import union_all
from tallygrove.operators.keywords import NO_FOLD
from tallygrove.operators.metrics import top_class
from tallygrove.operators.sampling import SEED

# Trees are materialized and broadcast in batches of at most this many nodes.
NODES_PER_BATCH = 8_000_000
# Maximum training size (rows times predictors). A task that completes subtrees holds about one byte per cell.
MAX_FITTING_CELLS = 100_000_000
# Root nodes, and nodes with more rows than this, are split using class counts aggregated by Spark.
BRANCH_ROWS = 100_000

_SAMPLE_TASK_ROWS = 20_000
_VOTE_COLUMNS = ("votes", "oob_votes")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each split considers ``mtry`` predictors, each leaf has at least ``min_node_size`` rows, and depth is unlimited.
    If there are more than ``max_rows`` labelled rows, a seeded hash of the keys samples about that many for training.
    Keywords and predictors are still learned from all rows, and all rows are scored.
    """

    trees: int = 500
    mtry: int = 10
    min_node_size: int = 4
    max_rows: int = 500_000
    seed: int = SEED

    def __post_init__(self):
        if min(self.trees, self.mtry, self.min_node_size, self.max_rows) < 1:
            raise ValueError(f"all sizes must be positive: {self}")

    def is_fitted_on(self, fraction: float) -> Column:
        """Return whether a row's ``key`` is in the sampled fraction, using a different hash from fold assignment."""
        return (
            xxhash64(lit("fitting"), lit(self.seed), "key") / 2.0**64 + 0.5 <= fraction
        )


@dataclass(frozen=True)
class ForestPlan:
    """Training plan for one forest: predictor indices, number of candidates per split and held-out fold."""

    predictors: tuple[int, ...]
    mtry: int
    held_out: int = NO_FOLD

    def tree(self, number: int, seed: int) -> TreePlan:
        """Build a tree's plan. All forests share bootstrap samples, so sampling noise does not affect comparisons."""
        return TreePlan(
            self.predictors, self.held_out, self.mtry, (seed * 2**32 + number) % 2**63
        )


def plan_forest(
    training_set: TrainingSet,
    mtry: int,
    categories: Sequence[str] | None = None,
    held_out_fold: int = NO_FOLD,
) -> ForestPlan:
    return ForestPlan(
        training_set.usable(held_out_fold, categories), mtry, held_out_fold
    )


@dataclass(frozen=True)
class Forests:
    """Fitted forests as materialized tables of ``(tree, node, feature, threshold, decrease, left_child, choice)``.

    A tree's root is node 1, and a right child's ID is ``left_child + 1``. Tree IDs for forest ``f`` start at
    ``f * settings.trees``, and each batch in ``waves`` holds up to ``wave_trees`` trees.
    """

    labels: Sequence[str]
    plans: Sequence[ForestPlan]
    settings: ForestSettings
    fitted_share: float
    wave_trees: int
    waves: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        training_set: Examples,
        plans: Sequence[ForestPlan],
        settings: ForestSettings,
        wave_nodes: int = NODES_PER_BATCH,
        branch_rows: int = BRANCH_ROWS,
    ) -> "Forests":
        num_labelled = training_set.class_rows().total()
        num_classes = len(training_set.labels)
        sample_size = min(num_labelled, settings.max_rows)
        if sample_size * len(training_set.predictors) > MAX_FITTING_CELLS:
            raise ValueError(
                f"{sample_size:,} rows of {len(training_set.predictors):,} predictors are too many: lower max_rows"
            )
        fraction = sample_size / max(num_labelled, 1)
        sample_df = training_set.examples
        if sample_size < num_labelled:
            sample_df = sample_df.filter(settings.is_fitted_on(fraction)).repartition(
                sample_size // _SAMPLE_TASK_ROWS + 1, "key"
            )
        sample_blocks = store_blocks(sample_df)

        def plan_batch(tree_ids: range) -> dict[int, TreePlan]:
            return {
                tree_id: plans[tree_id // settings.trees].tree(
                    tree_id % settings.trees, settings.seed
                )
                for tree_id in tree_ids
            }

        max_batch_size = max(
            1, wave_nodes // (2 * (sample_size // settings.min_node_size) + 1)
        )
        batch_size = max_batch_size - max_batch_size % settings.trees or max_batch_size
        batch_plans = list(
            map(plan_batch, _batch_trees(len(plans) * settings.trees, batch_size))
        )
        batches = grow_on_sample(
            sample_blocks, num_classes, batch_plans, settings.min_node_size, branch_rows
        )
        return cls(training_set.labels, plans, settings, fraction, batch_size, batches)

    @classmethod
    def from_nodes(
        cls,
        nodes_df: DataFrame,
        labels: Sequence[str],
        settings: ForestSettings,
        sample_fraction: float,
        batch_size: int,
    ) -> "Forests":
        """Rebuild a single forest with no held-out fold from its stored nodes."""
        batches = [
            nodes_df.filter(col("tree").between(tree_ids[0], tree_ids[-1]))
            for tree_ids in _batch_trees(settings.trees, batch_size)
        ]
        return cls(
            labels,
            [ForestPlan((), settings.mtry)],
            settings,
            sample_fraction,
            batch_size,
            batches,
        )

    def nodes(self, forest_id: int = 0) -> DataFrame:
        """Return the nodes of one forest, with its trees renumbered from 0."""
        num_trees = self.settings.trees
        nodes_df = union_all(self.waves).filter(
            col("tree").between(forest_id * num_trees, (forest_id + 1) * num_trees - 1)
        )
        return nodes_df.withColumn("tree", col("tree") % num_trees)

    def only(self, forest_id: int) -> "Forests":
        """Select a single forest, reusing its materialized nodes."""
        plan = self.plans[forest_id]
        settings = replace(self.settings, mtry=plan.mtry)
        forest = self.from_nodes(
            self.nodes(forest_id),
            self.labels,
            settings,
            self.fitted_share,
            self.wave_trees,
        )
        return replace(forest, plans=[plan])

    def predictions(self, examples_df: DataFrame) -> DataFrame:
        """Return each forest's predictions for its held-out fold, or for all rows if it has none.

        Columns: ``forest``, ``key``, ``fold``, ``truth``, ``predicted`` and ``scores``, the fraction of votes
        per label. ``oob_trees``, ``oob_predicted`` and ``oob_winning_votes`` use only the trees for which the row
        is out-of-bag. The prediction is null if no tree votes. Any extra columns of ``examples_df`` are appended.
        """

        def predict_label(votes_col: str) -> Column:
            return when(
                array_max(votes_col) > 0, top_class(col(votes_col), self.labels)
            )

        return (
            self._count_votes(examples_df)
            .withColumn("voters", node_row_count(col("votes")))
            .select(
                "forest",
                "key",
                "fold",
                lookup_by_index(self.labels, col("label")).alias("truth"),
                predict_label("votes").alias("predicted"),
                transform(
                    "votes", lambda count: try_divide(count, col("voters"))
                ).alias("scores"),
                node_row_count(col("oob_votes")).cast("int").alias("oob_trees"),
                predict_label("oob_votes").alias("oob_predicted"),
                array_max("oob_votes").cast("int").alias("oob_winning_votes"),
                *examples_df.drop(*Block._fields).columns,
            )
        )

    def _count_votes(self, examples_df: DataFrame) -> DataFrame:
        """Accumulate materialized vote counts, broadcasting one batch of trees at a time and avoiding a shuffle."""
        num_trees = self.settings.trees
        completed_dfs = []
        pending_dfs = []
        for tree_ids, nodes_df in zip(
            _batch_trees(len(self.plans) * num_trees, self.wave_trees), self.waves
        ):
            new_forest_ids = [
                tree_id // num_trees for tree_id in tree_ids if tree_id % num_trees == 0
            ]
            votes_df = union_all(
                pending_dfs
                + (
                    [self._blank_ballots(examples_df, new_forest_ids)]
                    if new_forest_ids
                    else []
                )
            )
            broadcast_trees = self._broadcast_routers(nodes_df)
            is_complete = col("forest") < tree_ids.stop // num_trees
            if tree_ids.stop % num_trees:
                pending_features = when(~is_complete, col("features"))
                updated_df = materialize(
                    self._vote(votes_df, broadcast_trees).withColumn(
                        "features", pending_features
                    )
                )
            else:
                updated_df = materialize(
                    self._vote(votes_df, broadcast_trees, used_up=["features"])
                )
            broadcast_trees.destroy()
            if tree_ids.stop // num_trees > tree_ids.start // num_trees:
                completed_dfs.append(updated_df.filter(is_complete).drop("features"))
            pending_dfs = (
                [updated_df.filter(~is_complete)] if tree_ids.stop % num_trees else []
            )
        return union_all(completed_dfs)

    def _blank_ballots(
        self, examples_df: DataFrame, forest_ids: Sequence[int]
    ) -> DataFrame:
        held_out_fold = lookup_by_index(
            [plan.held_out for plan in self.plans], col("forest"), "int"
        )
        exploded_df = examples_df.select(
            "*", explode(array_literal(forest_ids, "int")).alias("forest")
        )
        zero_votes = dict.fromkeys(
            _VOTE_COLUMNS, array_literal([0] * len(self.labels), "long")
        )
        return exploded_df.filter(
            (held_out_fold == NO_FOLD) | (held_out_fold == col("fold"))
        ).withColumns(
            {"is_fitted_on": self.settings.is_fitted_on(self.fitted_share)} | zero_votes
        )

    def _broadcast_routers(self, nodes_df: DataFrame) -> Broadcast:
        """Serialize the trees on the executors and broadcast them.

        Trees stay serialized until a task uses them, and node rows are never collected to the driver.
        """

        def serialize_tree(nodes: pa.Table) -> pa.Table:
            (tree,) = split_by_tree(nodes).values()
            return pa.table({"tree": nodes["tree"][:1], "packed": [pack_tree(tree)]})

        packed_df = (
            nodes_df.drop("decrease")
            .groupBy("tree")
            .applyInArrow(serialize_tree, "tree int, packed binary")
        )
        return nodes_df.sparkSession.sparkContext.broadcast(dict(packed_df.collect()))

    def _vote(
        self,
        votes_df: DataFrame,
        broadcast_trees: Broadcast,
        used_up: Sequence[str] = (),
    ) -> DataFrame:
        """Add the votes from one batch of trees, dropping the ``used_up`` columns before returning rows to Spark."""
        plans = self.plans
        num_trees = self.settings.trees
        seed = self.settings.seed

        def add_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in coalesce_batches(batches):
                block = to_block(table)
                forest_ids = to_numpy(table["forest"])
                is_sampled = to_numpy(table["is_fitted_on"])
                votes, oob_votes = (
                    to_numpy(table[name]).copy() for name in _VOTE_COLUMNS
                )
                for forest_id in np.unique(forest_ids).tolist():
                    row_indices = np.flatnonzero(forest_ids == forest_id)
                    rows = take(block, row_indices)
                    is_unsampled = ~is_sampled[row_indices]
                    for number in range(num_trees):
                        if packed_tree := broadcast_trees.value.get(
                            forest_id * num_trees + number
                        ):
                            vote_indices = row_indices, route_rows(
                                unpack_tree(packed_tree), rows.features
                            )
                            votes[vote_indices] += 1
                            oob_votes[vote_indices] += is_unsampled | (
                                plans[forest_id].tree(number, seed).weights(rows) == 0
                            )
                for name, counts in zip(_VOTE_COLUMNS, (votes, oob_votes)):
                    table = table.set_column(
                        table.schema.get_field_index(name),
                        name,
                        to_list_array(counts, np.int64),
                    )
                yield from table.drop_columns(list(used_up)).to_batches()

        return votes_df.mapInArrow(add_votes, votes_df.drop(*used_up).schema)


def _batch_trees(num_trees: int, batch_size: int) -> list[range]:
    return [
        range(start, min(start + batch_size, num_trees))
        for start in range(0, num_trees, batch_size)
    ]


def out_of_bag(predictions_df: DataFrame) -> DataFrame:
    """Replace ``predicted`` with the out-of-bag prediction, so the result can be passed to any metric."""
    return predictions_df.withColumn("predicted", col("oob_predicted"))
